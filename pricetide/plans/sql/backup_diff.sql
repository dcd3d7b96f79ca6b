-- uses: backup_fields
WITH saved AS (
    SELECT snapshot_date, price_date, product, price, true AS present
    FROM backup_fields WHERE status = 'ok' AND snapshot_date IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY snapshot_date, price_date, product)
), steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM saved)
    QUALIFY earlier IS NOT NULL
)
SELECT later AS snapshot_date, price_date, product, earlier AS previous_snapshot_date,
       CASE WHEN o.present IS NULL THEN 'added'
            WHEN n.present IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       o.price AS old_price, n.price AS new_price
FROM (FROM saved JOIN steps ON snapshot_date = earlier) o
FULL JOIN (FROM saved JOIN steps ON snapshot_date = later) n
    USING (later, earlier, price_date, product)
WHERE o.present IS DISTINCT FROM n.present OR o.price IS DISTINCT FROM n.price
