-- uses: page_offers, day_prices
SELECT price_date, product, price, status, seq
FROM page_offers ANTI JOIN day_prices USING (price_date, product)
QUALIFY seq = min(seq) OVER (PARTITION BY price_date, product)
