-- uses: calendar_days, week_totals
SELECT as_of, week(as_of - 7)::INT AS week_no, week(as_of - 14)::INT AS prior_week_no,
       coalesce(w.n_products, 0) AS n_products, coalesce(p.n_products, 0) AS prior_n_products,
       w.change_pct, w.mid / 100 AS midpoint, p.mid / 100 AS prior_midpoint,
       round((w.mid - p.mid) * 10000 / nullif(p.mid, 0)) / 100 AS week_over_week_pct,
       CASE WHEN week_over_week_pct < 0 THEN 'fell'
            WHEN week_over_week_pct >= 0 THEN 'rose' END AS direction
FROM calendar_days
LEFT JOIN week_totals w ON w.monday = as_of - 7
LEFT JOIN week_totals p ON p.monday = as_of - 14
WHERE isodow(as_of) = 1
