-- uses: incoming_rows, day_prices
SELECT price_date, product, arg_min(cents, seq) / 100 AS price, min(seq) AS seq
FROM incoming_rows ANTI JOIN day_prices USING (price_date, product)
WHERE cents IS NOT NULL
GROUP BY price_date, product
