-- uses: late_prices
SELECT price_date, product, cents / 100 AS price, seq FROM late_prices
