-- uses: extract_prices, day_prices
WITH captured AS (
    SELECT fecha AS price_date, product, pricing, max(seq) AS seq
    FROM redesigned_pages JOIN tracked_products USING (url)
    GROUP BY ALL
), ruled AS (
    SELECT price_date, product, price FROM extract_prices WHERE status IN ('ok', 'unavailable')
)
SELECT price_date, product, pricing, seq,
       price_date > (SELECT max(fecha) - 4 FROM redesigned_pages) AS held_out,
       coalesce(price, cents / 100) AS known_price
FROM captured
LEFT JOIN ruled USING (price_date, product)
LEFT JOIN day_prices USING (price_date, product)
