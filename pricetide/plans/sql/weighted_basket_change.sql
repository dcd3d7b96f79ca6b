-- uses: calendar_days, month_pairs, tracked_products
WITH costs AS (
    SELECT as_of, s * (porcion * 1000)::HUGEINT AS s, e * (porcion * 1000)::HUGEINT AS e
    FROM month_pairs JOIN tracked_products USING (product)
    WHERE porcion > 0
)
SELECT as_of, count(s) AS n_products, sum(s) / 100000 AS start_cost, sum(e) / 100000 AS end_cost,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct
FROM calendar_days LEFT JOIN costs USING (as_of)
GROUP BY as_of
