-- uses: request_pairs
SELECT request_id, product,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY e::HUGEINT * 1000000000000000000000000 // s DESC, product
       ) AS position,
       s / 100 AS start_price, e / 100 AS end_price, round((e - s) * 10000 / s) / 100 AS change_pct
FROM request_pairs
