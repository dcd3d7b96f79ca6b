-- uses: day_prices
SELECT b.price_date AS as_of, a.product, a.cents AS s, b.cents AS e
FROM day_prices b
JOIN day_prices a ON a.price_date = date_trunc('month', b.price_date) AND a.product = b.product
WHERE a.cents <> 0 AND b.cents <> 0
