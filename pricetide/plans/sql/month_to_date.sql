-- uses: calendar_days, month_pairs
SELECT as_of,
       CASE WHEN as_of NOT IN (SELECT fecha FROM price_history)
              OR date_trunc('month', as_of) NOT IN (SELECT fecha FROM price_history)
            THEN 'missing_day'
            WHEN count(s) = 0 THEN 'empty_basket'
            ELSE 'ok' END AS status,
       count(s) AS n_products,
       sum(s) / 100 AS start_total,
       sum(e) / 100 AS end_total,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct,
       round(sum(s + e) / 2) / 100 AS midpoint
FROM calendar_days LEFT JOIN month_pairs USING (as_of)
GROUP BY as_of
