WITH cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM backup_lines
    WHERE line NOT IN ('', 'fecha,producto,precio')
), typed AS (
    SELECT *,
           [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x) FOR x IN raw] AS f,
           try_cast(regexp_extract(f[1], '^\d{4}-\d\d-\d\d') AS DATE) AS dated,
           CASE WHEN regexp_full_match(f[3], '-?\d+(\.\d+)?')
                 AND abs(try_cast(f[3] AS DOUBLE)) <= 1e9
                THEN try_cast(f[3] AS DECIMAL(18, 2))::DOUBLE END AS amount
    FROM cut
), checked AS (
    SELECT *,
           CASE WHEN len(raw) <> 3 OR array_to_string(raw, ',') <> line OR f[2] = ''
                THEN 'bad_fields'
                WHEN dated IS NULL THEN 'bad_date'
                WHEN amount IS NULL AND lower(f[3]) NOT IN ('', 'nan') THEN 'bad_price'
                ELSE 'ok' END AS status
    FROM typed
)
SELECT line_no,
       try_cast(regexp_extract(file_name, '(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) AS snapshot_date,
       CASE WHEN status = 'ok' THEN dated END AS price_date,
       CASE WHEN status = 'ok' THEN f[2] END AS product,
       CASE WHEN status = 'ok' THEN amount END AS price,
       status
FROM checked
