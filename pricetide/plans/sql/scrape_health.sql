-- uses: extract_prices
WITH fetches AS (
    SELECT fecha AS price_date, count(*) AS n_captures,
           count(*) - count(DISTINCT url) AS n_replaced,
           count(*) FILTER (NOT wanted) AS n_stray
    FROM (
        SELECT DISTINCT seq, fecha, url,
               EXISTS (FROM tracked_products t WHERE t.url = p.url) AS wanted
        FROM product_pages p
    )
    GROUP BY fecha
)
SELECT price_date,
       count(*) FILTER (status = 'ok') AS n_ok,
       count(*) FILTER (status = 'unavailable') AS n_unavailable,
       count(*) FILTER (status = 'no_page') AS n_no_page,
       count(*) FILTER (status NOT IN ('ok', 'unavailable', 'no_page')) AS n_unreadable,
       n_captures, n_replaced, n_stray
FROM fetches LEFT JOIN extract_prices USING (price_date)
GROUP BY price_date, n_captures, n_replaced, n_stray
