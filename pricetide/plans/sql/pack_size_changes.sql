-- uses: page_prices
WITH usable AS (
    SELECT url, fecha, (shelf_price * 100)::HUGEINT AS shelf, (unit_price * 100)::HUGEINT AS unit
    FROM (SELECT url, fecha, max(seq) AS seq FROM product_pages GROUP BY url, fecha)
    JOIN page_prices USING (seq)
    WHERE unit_status = 'ok' AND shelf_status = 'ok' AND unit_price > 0 AND shelf_price > 0
)
SELECT n.url, n.fecha AS price_date, o.fecha AS previous_date, o.shelf / o.unit AS previous_size,
       n.shelf / n.unit AS size, n.shelf / o.shelf AS shelf_ratio
FROM usable n ASOF JOIN usable o ON o.url = n.url AND n.fecha > o.fecha
WHERE 100 * n.shelf * o.unit NOT BETWEEN 97 * o.shelf * n.unit AND 103 * o.shelf * n.unit
