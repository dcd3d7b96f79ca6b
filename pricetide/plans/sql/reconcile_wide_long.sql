-- uses: wide_store_cells, day_prices
SELECT price_date, product,
       CASE WHEN l.cents IS NULL THEN 'only_wide'
            WHEN w.cents IS NULL THEN 'only_long'
            ELSE 'differs' END AS issue,
       w.cents / 100 AS wide_price, l.cents / 100 AS long_price
FROM (SELECT *, (price::VARCHAR::DECIMAL(15, 2) * 100)::BIGINT AS cents FROM wide_store_cells) w
FULL JOIN (FROM day_prices WHERE product IN (SELECT product FROM to_long)) l
    USING (price_date, product)
WHERE w.cents IS DISTINCT FROM l.cents
