-- uses: day_prices
SELECT request_id, z.product, p.price_date AS last_priced_date, p.cents / 100 AS last_price
FROM period_requests
JOIN day_prices z ON z.price_date = dia2 AND z.cents = 0
ASOF LEFT JOIN (FROM day_prices WHERE cents <> 0) p
    ON p.product = z.product AND z.price_date > p.price_date
WHERE dia1 IN (SELECT fecha FROM price_history)
