-- uses: day_prices
SELECT price_date,
       count(*) FILTER (ratio > 1) AS n_up,
       count(*) FILTER (ratio < 1) AS n_down,
       count(*) FILTER (ratio = 1) AS n_same,
       count(*) FILTER (ratio IS NULL) AS n_new,
       median(ratio) FILTER (ratio > 1) AS median_up,
       median(ratio) FILTER (ratio < 1) AS median_down
FROM (
    SELECT price_date, cents / lag(cents) OVER (PARTITION BY product ORDER BY price_date) AS ratio
    FROM day_prices WHERE cents > 0
)
GROUP BY price_date
