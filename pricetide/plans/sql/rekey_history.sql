-- uses: history_rows, key_repairs
SELECT price_date, coalesce(new_key, h.product) AS product,
       arg_min(cents, id) FILTER (cents IS NOT NULL) / 100 AS price,
       count(new_key) AS n_moved, count(*) AS n_rows
FROM history_rows h LEFT JOIN key_repairs ON old_key = h.product
GROUP BY 1, 2
HAVING n_moved > 0
