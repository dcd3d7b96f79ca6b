SELECT id AS run_id, product, fecha AS price_date,
       CASE WHEN isfinite(cell) AND abs(cell) <= 1e9 THEN cell END AS price
FROM wide_runs UNPIVOT INCLUDE NULLS (cell FOR product IN (COLUMNS(* EXCLUDE (id, fecha))))
