-- uses: history_rows
SELECT price_date, product,
       arg_min(cents, id) FILTER (cents IS NOT NULL) AS cents,
       min(id) FILTER (cents IS NOT NULL) AS source_id,
       count(*) AS n_rows
FROM history_rows
GROUP BY price_date, product
