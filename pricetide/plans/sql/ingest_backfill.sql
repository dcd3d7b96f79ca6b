-- uses: loaded_history
SELECT price_date,
       count(*) FILTER (status = 'no_page') AS n_no_page,
       count(*) FILTER (status <> 'no_page' AND origin = 'stored') AS n_skipped,
       count(*) FILTER (origin = 'added') AS n_added,
       coalesce(sum(round(price * 100)) FILTER (origin = 'added'), 0) / 100 AS added_total,
       count(origin) AS n_stored
FROM (SELECT DISTINCT fecha AS price_date FROM product_pages)
LEFT JOIN (
    SELECT price_date, status, origin, h.price
    FROM extract_prices FULL JOIN loaded_history h USING (price_date, product)
) USING (price_date)
GROUP BY price_date
