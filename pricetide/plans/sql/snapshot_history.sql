-- uses: history_rows
SELECT snapshot_date, price_date, count(*) AS n_rows, count(DISTINCT product) AS n_products,
       coalesce(sum(cents), 0) / 100 AS total
FROM (SELECT unnest([max(fecha) - 1, max(fecha)]) AS snapshot_date FROM price_history)
JOIN history_rows ON price_date <= snapshot_date
GROUP BY snapshot_date, price_date
