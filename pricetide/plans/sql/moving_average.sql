-- uses: day_prices
SELECT product, price_date, cents / 100 AS price,
       count(*) OVER last_7 AS n_7, avg(cents) OVER last_7 / 100 AS mean_7,
       count(*) OVER last_30 AS n_30, avg(cents) OVER last_30 / 100 AS mean_30
FROM day_prices
WHERE cents <> 0
WINDOW last_7 AS (PARTITION BY product ORDER BY price_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY product ORDER BY price_date RANGE INTERVAL 29 DAYS PRECEDING)
