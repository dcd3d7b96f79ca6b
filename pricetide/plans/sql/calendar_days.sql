SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS as_of
FROM price_history
