-- uses: request_pairs
SELECT request_id,
       count(s) AS n_products,
       count(s) FILTER (panel) AS n_panel,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct,
       round(sum(e - s) FILTER (panel) * 10000 / nullif(sum(s) FILTER (panel), 0)) / 100
           AS panel_change_pct
FROM period_requests
LEFT JOIN (SELECT *, md5(product) < '2' AS panel FROM request_pairs) USING (request_id)
GROUP BY request_id
