-- uses: day_prices, late_prices
SELECT * FROM (
    SELECT price_date, product, cents / 100 AS price, 'stored' AS origin FROM day_prices
    UNION ALL
    SELECT price_date, product, cents / 100, 'added' FROM late_prices
)
WHERE price_date = (SELECT max(fecha) FROM incoming_prices)
