-- uses: day_prices
WITH sold AS (
    FROM day_prices WHERE cents > 0
), days AS (
    SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS previous_date
    FROM (SELECT DISTINCT price_date FROM sold)
), links AS (
    SELECT d.price_date, d.previous_date, count(a.cents) AS n_products,
           coalesce(sum(b.cents) FILTER (a.cents > 0) / sum(a.cents), 1) AS link
    FROM days d
    JOIN sold b ON b.price_date = d.price_date
    LEFT JOIN sold a ON a.price_date = d.previous_date AND a.product = b.product
    GROUP BY d.price_date, d.previous_date
)
SELECT *, 100 * exp(sum(ln(link)) OVER (ORDER BY price_date)) AS index_value FROM links
