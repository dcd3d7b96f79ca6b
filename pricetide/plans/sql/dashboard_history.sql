-- uses: day_prices
SELECT DISTINCT request_id, product, price_date, cents / 100 AS price
FROM (SELECT request_id, desde, hasta, unnest(productos) AS product FROM dashboard_requests)
JOIN day_prices USING (product)
WHERE cents IS NOT NULL
  AND (desde IS NULL OR desde <= price_date)
  AND (hasta IS NULL OR price_date <= hasta)
