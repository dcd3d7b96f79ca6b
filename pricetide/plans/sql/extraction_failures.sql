-- uses: extract_prices
WITH failures AS (
    SELECT product, count(*) AS n_days, min(price_date) AS first_date, max(price_date) AS last_date
    FROM extract_prices WHERE status = 'no_price_element'
    GROUP BY product
)
SELECT f.product, pricing, url, n_days, first_date, last_date,
       EXISTS (
           FROM extract_prices e
           WHERE e.product = f.product AND status = 'ok' AND price_date > last_date
       ) AS recovered
FROM failures f JOIN tracked_products USING (product)
