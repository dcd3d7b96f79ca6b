-- uses: loaded_history
WITH run AS (
    SELECT max(fecha) + 1 AS as_of, max(fecha) AS snapshot_date, count(*) AS n_backed_up
    FROM price_history
), today AS (
    SELECT product, (price * 100)::HUGEINT AS e FROM loaded_history JOIN run ON price_date = as_of
), base AS (
    SELECT product, (price * 100)::HUGEINT AS s
    FROM loaded_history JOIN run ON price_date = date_trunc('month', as_of)
), pairs AS (
    SELECT s, e, round((e - s) * 10000 / s) / 100 AS pct,
           printf('%s%.2f%% para %s', chr(10), pct, replace(product, '_', ' ')) AS entry,
           row_number() OVER (ORDER BY e * 1000000000000000000000000 // s DESC, product) AS place,
           count(*) OVER () AS n
    FROM base JOIN today USING (product)
    WHERE s <> 0 AND e <> 0
), figures AS (
    SELECT EXISTS (FROM base) AND EXISTS (FROM today) AS has_data,
           count(*) AS n_products,
           round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct,
           string_agg(entry, ', ' ORDER BY place) FILTER (place <= 4 AND pct <> 0) AS top,
           string_agg(entry, ', ' ORDER BY place) FILTER (place > n - 4 AND pct <> 0) AS bottom
    FROM pairs
)
SELECT as_of, snapshot_date, n_backed_up, (SELECT count(*) FROM today) AS n_added,
       CASE WHEN NOT has_data THEN 'missing_day'
            WHEN n_products = 0 THEN 'empty_basket'
            ELSE 'ok' END AS status,
       n_products, change_pct,
       CASE WHEN has_data THEN coalesce(top, '') END AS risers,
       CASE WHEN has_data THEN coalesce(bottom, '') END AS fallers,
       CASE WHEN has_data THEN (SELECT count(*) FROM today WHERE e = 0) END AS n_unavailable,
       as_of NOT IN (SELECT fecha FROM sent_ledger WHERE canal = 'feed') AS feed_pending
FROM run POSITIONAL JOIN figures
