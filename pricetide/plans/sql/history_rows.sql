SELECT id, fecha AS price_date, producto AS product,
       CASE WHEN abs(precio) <= 1e9
            THEN (try_cast(precio::VARCHAR AS DECIMAL(15, 2)) * 100)::BIGINT END AS cents
FROM price_history
