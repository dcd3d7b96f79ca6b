-- uses: month_to_date
SELECT as_of, status, n_products, change_pct
FROM month_to_date
WHERE as_of IN (SELECT fecha FROM price_history)
