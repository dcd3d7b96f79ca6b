-- uses: incoming_rows
SELECT price_date,
       count(*) AS n_rows,
       (SELECT count(*) FROM incoming_prices WHERE fecha = price_date) - count(*) AS n_redelivered,
       count(*) FILTER (cents IS NULL) AS n_missing,
       count(*) FILTER (cents = 0) AS n_zero,
       count(DISTINCT product) AS n_products,
       count(DISTINCT product) FILTER (n_prices > 1) AS n_conflicts,
       count(cents) = count(*) AS accepted
FROM (
    SELECT *, count(DISTINCT cents) OVER (PARTITION BY price_date, product) AS n_prices
    FROM incoming_rows
)
GROUP BY price_date
