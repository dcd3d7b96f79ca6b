-- uses: rank_changes
WITH ranked AS (
    SELECT *, coalesce(cantidad, 4) AS k, count(*) OVER (PARTITION BY request_id) AS n
    FROM rank_changes JOIN period_requests USING (request_id)
)
SELECT request_id, 'top' AS side, position::INT AS position,
       product, start_price, end_price, change_pct
FROM ranked WHERE position <= k
UNION ALL
SELECT request_id, 'bottom', (position - greatest(n - k, 0))::INT,
       product, start_price, end_price, change_pct
FROM ranked WHERE position > n - k
