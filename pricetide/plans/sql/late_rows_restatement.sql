-- uses: month_to_date, day_prices, late_prices
WITH loaded AS (
    SELECT price_date, product, cents FROM day_prices
    UNION ALL
    SELECT price_date, product, cents FROM late_prices
), pairs AS (
    SELECT b.price_date AS as_of, a.cents AS s, b.cents AS e
    FROM loaded b
    JOIN loaded a ON a.price_date = date_trunc('month', b.price_date) AND a.product = b.product
    WHERE a.cents <> 0 AND b.cents <> 0
), revised AS (
    SELECT as_of,
           CASE WHEN as_of NOT IN (SELECT price_date FROM loaded)
                  OR date_trunc('month', as_of) NOT IN (SELECT price_date FROM loaded)
                THEN 'missing_day'
                WHEN count(s) = 0 THEN 'empty_basket'
                ELSE 'ok' END AS status,
           count(s) AS n_products,
           round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct
    FROM calendar_days LEFT JOIN pairs USING (as_of)
    GROUP BY as_of
)
SELECT as_of, o.status AS old_status, n.status AS new_status,
       o.n_products AS old_n_products, n.n_products AS new_n_products,
       o.change_pct AS old_change_pct, n.change_pct AS new_change_pct
FROM month_to_date o JOIN revised n USING (as_of)
WHERE o.status <> n.status
   OR o.n_products <> n.n_products
   OR o.change_pct IS DISTINCT FROM n.change_pct
