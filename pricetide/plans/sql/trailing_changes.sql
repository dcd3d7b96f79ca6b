-- uses: calendar_days, day_prices
WITH periods AS (
    SELECT as_of, unnest([1, 7, 30, 365]) AS horizon_days FROM calendar_days
), pairs AS (
    SELECT as_of, horizon_days, a.cents AS s, b.cents AS e
    FROM periods
    JOIN day_prices b ON b.price_date = as_of
    JOIN day_prices a ON a.price_date = as_of - horizon_days AND a.product = b.product
    WHERE a.cents <> 0 AND b.cents <> 0
)
SELECT as_of, horizon_days,
       CASE WHEN as_of NOT IN (SELECT fecha FROM price_history)
              OR as_of - horizon_days NOT IN (SELECT fecha FROM price_history) THEN 'missing_day'
            WHEN count(s) = 0 THEN 'empty_basket'
            ELSE 'ok' END AS status,
       count(s) AS n_products,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct
FROM periods LEFT JOIN pairs USING (as_of, horizon_days)
GROUP BY as_of, horizon_days
