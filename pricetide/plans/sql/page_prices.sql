-- uses: page_elements
WITH boxes AS (
    SELECT seq, min(place) AS opened, arg_min(open_divs, place) AS divs
    FROM page_elements WHERE name = 'div' AND id = 'productInfoContainer'
    GROUP BY seq
), inside AS (
    SELECT e.* FROM page_elements e JOIN boxes USING (seq)
    WHERE place > opened
    QUALIFY min(open_divs) OVER (PARTITION BY seq ORDER BY place) >= divs
), wanted AS (
    SELECT seq, unnest(['unit', 'atg_store_newPrice']) AS class
    FROM (SELECT DISTINCT seq FROM product_pages)
), spans AS (
    SELECT seq, class, min(place) AS opened,
           arg_min(open_divs, place) AS divs, arg_min(open_spans, place) AS depth
    FROM wanted JOIN inside USING (seq)
    WHERE name = 'span' AND list_contains(classes, class)
    GROUP BY seq, class
), tokens AS (
    SELECT seq, class, regexp_extract(
               replace(string_agg(text_after, '' ORDER BY place), '&#36;', '$'), '\$([0-9.,]+)', 1
           ) AS token
    FROM (
        FROM spans JOIN inside USING (seq)
        WHERE place >= opened
        QUALIFY bool_and(open_divs >= divs AND open_spans >= depth)
            OVER (PARTITION BY seq, class ORDER BY place)
    )
    GROUP BY seq, class
), readings AS (
    SELECT seq, class,
           try_cast(token.replace('.', '').replace(',', '.') AS DECIMAL(18, 2))::DOUBLE AS amount,
           CASE WHEN seq NOT IN (SELECT seq FROM boxes) THEN 'no_container'
                WHEN seq IN (
                    SELECT seq FROM inside
                    WHERE name = 'div' AND list_contains(classes, 'product_not_available')
                ) THEN 'unavailable'
                WHEN token IS NULL THEN 'no_price_element'
                WHEN token = '' THEN 'no_number'
                WHEN amount IS NULL OR amount > 1e9 THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM wanted LEFT JOIN tokens USING (seq, class)
)
SELECT seq, if(u.status = 'ok', u.amount, 0) AS unit_price, u.status AS unit_status,
       if(s.status = 'ok', s.amount, 0) AS shelf_price, s.status AS shelf_status
FROM readings u JOIN readings s USING (seq)
WHERE u.class = 'unit' AND s.class <> 'unit'
