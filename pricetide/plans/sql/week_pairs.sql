-- uses: day_prices
SELECT a.price_date AS monday, a.product, a.cents AS s, b.cents AS e
FROM day_prices a JOIN day_prices b ON b.price_date = a.price_date + 6 AND b.product = a.product
WHERE isodow(a.price_date) = 1 AND a.cents <> 0 AND b.cents <> 0
