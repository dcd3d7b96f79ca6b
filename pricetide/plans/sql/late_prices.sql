-- uses: incoming_rows, day_prices
SELECT price_date, product, arg_min(cents, seq) AS cents, min(seq) AS seq
FROM incoming_rows ANTI JOIN day_prices USING (price_date, product)
WHERE price_date NOT IN (SELECT price_date FROM incoming_rows WHERE cents IS NULL)
GROUP BY price_date, product
