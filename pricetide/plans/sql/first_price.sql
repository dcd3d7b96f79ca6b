-- uses: day_prices
SELECT price_date, product, cents / 100 AS price, source_id, n_rows FROM day_prices
