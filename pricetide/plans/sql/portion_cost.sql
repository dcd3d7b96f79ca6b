-- uses: day_prices, tracked_products
SELECT price_date, product, cents / 100 AS price, porcion::DOUBLE AS portion,
       cents * porcion / 100 AS cost
FROM day_prices JOIN tracked_products USING (product)
WHERE cents <> 0
