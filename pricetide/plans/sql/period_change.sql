-- uses: request_pairs
SELECT request_id,
       CASE WHEN NOT EXISTS (FROM price_history WHERE fecha = dia1)
              OR NOT EXISTS (FROM price_history WHERE fecha = dia2) THEN 'missing_day'
            WHEN count(s) = 0 THEN 'empty_basket'
            ELSE 'ok' END AS status,
       count(s) AS n_products,
       sum(s) / 100 AS start_total,
       sum(e) / 100 AS end_total,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct,
       round(sum(s + e) / 2) / 100 AS midpoint
FROM period_requests LEFT JOIN request_pairs USING (request_id)
GROUP BY request_id, dia1, dia2
