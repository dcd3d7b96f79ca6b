-- uses: period_change, period_movers, unavailable_products
WITH lists AS (
    SELECT request_id,
           string_agg(entry, ', ' ORDER BY position) FILTER (side = 'top') AS top,
           string_agg(entry, ', ' ORDER BY position) FILTER (side = 'bottom') AS bottom
    FROM (
        SELECT *,
               printf('%s%.2f%% para %s', chr(10), change_pct, replace(product, '_', ' ')) AS entry
        FROM period_movers WHERE change_pct <> 0
    )
    GROUP BY request_id
)
SELECT request_id, status, change_pct,
       CASE WHEN status <> 'missing_day' THEN coalesce(top, '') END AS risers,
       CASE WHEN status <> 'missing_day' THEN coalesce(bottom, '') END AS fallers,
       CASE WHEN status <> 'missing_day'
            THEN (SELECT count(*) FROM unavailable_products u WHERE u.request_id = c.request_id)
       END AS n_unavailable
FROM period_change c LEFT JOIN lists USING (request_id)
