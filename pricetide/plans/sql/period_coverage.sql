-- uses: day_prices, request_pairs
SELECT request_id, n_start, n_end, n_start > 0 AND n_end > 0 AS has_data, n_matched,
       priced_start - n_matched AS n_start_only, priced_end - n_matched AS n_end_only
FROM (
    SELECT request_id,
           (SELECT count(*) FROM day_prices WHERE price_date = dia1) AS n_start,
           (SELECT count(*) FROM day_prices WHERE price_date = dia2) AS n_end,
           (SELECT count(*) FROM day_prices WHERE price_date = dia1 AND cents <> 0) AS priced_start,
           (SELECT count(*) FROM day_prices WHERE price_date = dia2 AND cents <> 0) AS priced_end,
           (SELECT count(*) FROM request_pairs p WHERE p.request_id = r.request_id) AS n_matched
    FROM period_requests r
)
