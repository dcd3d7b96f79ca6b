SELECT DISTINCT id,
       try_cast(regexp_extract(f.fecha, '^\d{4}-\d\d-\d\d') AS DATE) AS fecha,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (id, fecha)))
             AND abs(COLUMNS(* EXCLUDE (id, fecha))) <= 1e9
            THEN COLUMNS(* EXCLUDE (id, fecha)) END
FROM wide_file f
WHERE try_cast(regexp_extract(f.fecha, '^\d{4}-\d\d-\d\d') AS DATE) IS NOT NULL
