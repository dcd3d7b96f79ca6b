-- uses: day_prices
WITH run_starts AS (
    SELECT product, price_date, cents
    FROM day_prices WHERE cents > 0
    QUALIFY cents IS DISTINCT FROM lag(cents) OVER (PARTITION BY product ORDER BY price_date)
)
SELECT product, price_date AS start_date, lead(price_date) OVER runs AS back_date,
       lag(cents) OVER runs / 100 AS regular_price, cents / 100 AS offer_price,
       lead(cents) OVER runs / 100 AS price_after
FROM run_starts
WINDOW runs AS (PARTITION BY product ORDER BY price_date)
QUALIFY cents * 10 <= lag(cents) OVER runs * 9
    AND back_date - start_date <= 14
    AND price_after >= regular_price
