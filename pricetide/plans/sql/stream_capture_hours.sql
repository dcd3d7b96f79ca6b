SELECT date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start,
       count(*) AS n_captures, count(DISTINCT url) AS n_urls,
       count(*) FILTER (coalesce(html, '') = '') AS n_blank,
       sum(strlen(coalesce(html, '')))::BIGINT AS html_bytes
FROM (SELECT DISTINCT * FROM product_pages)
GROUP BY hour_start
