WITH fetches AS (
    SELECT url, fetched_at,
           fetched_at - lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at)
               > INTERVAL 30 MINUTES AS after_pause
    FROM (SELECT DISTINCT seq, url, fetched_at AT TIME ZONE 'UTC' AS fetched_at FROM product_pages)
)
SELECT url, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch, count(*) AS n_captures
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY url ORDER BY fetched_at) AS burst
    FROM fetches
)
GROUP BY url, burst
HAVING count(*) >= 2
