-- uses: day_prices
SELECT product, source + age::INT AS price_date, arg_min(cents, age) / 100 AS price,
       max(source) AS source_date, min(age)::INT AS age_days
FROM (
    SELECT product, price_date AS source, cents, unnest(range(15)) AS age
    FROM day_prices WHERE cents <> 0
)
WHERE source + age::INT <= (SELECT max(fecha) FROM price_history)
GROUP BY product, price_date
