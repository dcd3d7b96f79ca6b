-- uses: day_prices, late_prices
WITH loaded AS (
    SELECT price_date, product, cents FROM day_prices
    UNION ALL
    SELECT price_date, product, cents FROM late_prices
), asked AS (
    SELECT DISTINCT request_id, unnest(productos) AS product, desde, hasta FROM dashboard_requests
)
SELECT request_id, product, price_date, cents / 100 AS price
FROM asked JOIN loaded USING (product)
WHERE cents IS NOT NULL
  AND price_date BETWEEN coalesce(desde, price_date) AND coalesce(hasta, price_date)
