-- uses: day_prices
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY price_date)
              - row_number() OVER (PARTITION BY product, cents ORDER BY price_date) AS island
    FROM day_prices WHERE cents IS NOT NULL
)
SELECT product, min(price_date) AS valid_from, max(price_date) AS last_seen,
       lead(min(price_date)) OVER (PARTITION BY product ORDER BY min(price_date)) AS valid_to,
       cents / 100 AS price, count(*) AS n_days
FROM numbered
GROUP BY product, cents, island
