-- uses: day_prices
SELECT product, count(*) AS n_days, count(*) - count(cents) AS n_missing,
       count(*) FILTER (cents = 0) AS n_zero, min(price_date) AS first_date,
       max(price_date) AS last_date, coalesce(sum(cents), 0) / 100 AS total
FROM day_prices
GROUP BY product
