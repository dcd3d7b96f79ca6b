-- uses: price_spells
SELECT product, valid_from AS start_date, last_seen AS end_date, n_days,
       lag(price) OVER spells AS price_before, valid_to AS back_date,
       lead(price) OVER spells AS price_after
FROM price_spells
WINDOW spells AS (PARTITION BY product ORDER BY valid_from)
QUALIFY price = 0
