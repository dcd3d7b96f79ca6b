-- uses: extract_prices, day_prices
SELECT price_date, product, cents / 100 AS price, 'stored' AS origin FROM day_prices
UNION ALL
SELECT price_date, product, price, 'added'
FROM extract_prices ANTI JOIN day_prices USING (price_date, product)
WHERE status <> 'no_page'
