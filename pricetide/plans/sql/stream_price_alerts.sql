-- uses: incoming_rows, day_prices
SELECT seq, i.price_date, i.product, i.cents / 100 AS price,
       b.price_date AS base_date, b.cents / 100 AS base_price,
       round((i.cents - b.cents) * 10000 / b.cents) / 100 AS change_pct
FROM incoming_rows i
ASOF JOIN (FROM day_prices WHERE cents > 0) b
    ON b.product = i.product AND i.price_date > b.price_date
WHERE i.cents > 0 AND abs(i.cents - b.cents) * 10 >= b.cents
