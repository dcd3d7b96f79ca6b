-- uses: day_prices
SELECT product, count(*) AS n_days, exp(30 * regr_slope(y, x)) AS monthly_factor,
       exp(regr_intercept(y, x)) AS fitted_price
FROM (
    SELECT product, ln(cents / 100) AS y,
           price_date - max(price_date) OVER (PARTITION BY product) AS x
    FROM day_prices WHERE cents > 0
)
GROUP BY product
HAVING count(*) >= 2
