-- uses: day_prices
SELECT product, price_date, cents / 100 AS price, n_neighbours, middle / 100 AS median_price
FROM (
    SELECT *, count(*) FILTER (cents > 0) OVER nearby AS n_neighbours,
           median(cents) FILTER (cents > 0) OVER nearby AS middle
    FROM day_prices
    WHERE cents <> 0
    WINDOW nearby AS (
        PARTITION BY product ORDER BY price_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE n_neighbours >= 3 AND (cents > 3 * middle OR 3 * cents < middle)
