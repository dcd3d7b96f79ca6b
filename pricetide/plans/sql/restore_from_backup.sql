-- uses: backup_fields, day_prices
SELECT price_date, product, price, snapshot_date
FROM backup_fields ANTI JOIN day_prices USING (price_date, product)
WHERE price IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY price_date, product ORDER BY snapshot_date DESC, line_no
) = 1
