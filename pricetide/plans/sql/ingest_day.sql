-- uses: loaded_history
SELECT * FROM loaded_history WHERE price_date = (SELECT max(fecha) FROM price_history)
