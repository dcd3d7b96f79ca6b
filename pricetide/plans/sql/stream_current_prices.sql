-- uses: incoming_rows
SELECT product, max(i.price_date) AS last_date,
       last(cents ORDER BY i.price_date, seq) <> 0 AS available,
       last(cents ORDER BY i.price_date, seq) FILTER (cents <> 0) / 100 AS price,
       max(i.price_date) FILTER (cents <> 0) AS price_date
FROM incoming_rows i
WHERE cents IS NOT NULL
GROUP BY product
