-- uses: day_prices
SELECT product, grain, date_trunc(grain, price_date)::DATE AS period_start,
       count(*) AS n_days, count(price) AS n_priced,
       arg_min(price, price_date) FILTER (price IS NOT NULL) AS open_price,
       arg_max(price, price_date) FILTER (price IS NOT NULL) AS close_price,
       min(price) AS min_price, max(price) AS max_price, avg(nullif(cents, 0)) / 100 AS mean_price
FROM (
    SELECT product, price_date, cents, nullif(cents, 0) / 100 AS price,
           unnest(['week', 'month']) AS grain
    FROM day_prices WHERE cents IS NOT NULL
)
GROUP BY product, grain, period_start
