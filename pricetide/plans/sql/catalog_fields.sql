WITH lines AS (
    SELECT line_no, regexp_replace(line, '\r$', '') || ';' AS text FROM catalog_lines
), cut AS (
    SELECT line_no, text, regexp_extract_all(text, '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS raw
    FROM lines
    WHERE text NOT IN (';', 'producto;cantidad_g_ml;url;tipo_producto;porcion;')
), checked AS (
    SELECT line_no,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f,
           CASE WHEN len(raw) <> 5 OR array_to_string(raw, ';') || ';' <> text THEN 'bad_fields'
                WHEN f[1] IS NULL THEN 'no_name'
                WHEN NOT regexp_full_match(f[5], '\d{1,3}(\.\d{1,3})?') THEN 'bad_portion'
                ELSE 'ok' END AS status
    FROM cut
)
SELECT line_no, v[1] AS name, v[2] AS quantity_raw, v[3] AS url, v[4] AS pricing,
       v[5]::DOUBLE AS portion, status
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS v FROM checked)
