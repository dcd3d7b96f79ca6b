SELECT min(id) AS first_id, fecha AS price_date, producto AS product,
       CASE WHEN NOT isnan(precio) THEN precio END AS price, count(*) AS n_copies
FROM price_history
GROUP BY ALL
