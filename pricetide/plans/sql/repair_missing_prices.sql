-- uses: day_prices, incoming_rows
SELECT price_date, product, s.cents / 100 AS old_price,
       arg_max(i.cents, seq) / 100 AS new_price, max(seq) AS seq
FROM day_prices s JOIN incoming_rows i USING (price_date, product)
WHERE coalesce(s.cents, 0) = 0 AND i.cents <> 0
GROUP BY price_date, product, s.cents
