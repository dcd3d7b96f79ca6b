-- uses: day_prices
WITH monthly AS (
    SELECT product, date_trunc('month', price_date)::DATE AS month_start, avg(cents) AS price
    FROM day_prices WHERE cents > 0
    GROUP BY ALL
), jevons AS (
    SELECT a.month_start AS a, b.month_start AS b, geomean(b.price / a.price) AS j
    FROM monthly a JOIN monthly b USING (product)
    GROUP BY a.month_start, b.month_start
), routes AS (
    SELECT y.b AS month_start, 100 * geomean(x.j * y.j) AS index_value
    FROM jevons x JOIN jevons y ON y.a = x.b
    WHERE x.a = (SELECT min(month_start) FROM monthly)
    GROUP BY y.b
)
SELECT month_start, count(*) AS n_products, index_value
FROM monthly LEFT JOIN routes USING (month_start)
GROUP BY month_start, index_value
