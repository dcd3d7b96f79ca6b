-- uses: day_prices
SELECT request_id, a.product, a.cents AS s, b.cents AS e
FROM period_requests
JOIN day_prices a ON a.price_date = dia1
JOIN day_prices b ON b.price_date = dia2 AND b.product = a.product
WHERE a.cents <> 0 AND b.cents <> 0
