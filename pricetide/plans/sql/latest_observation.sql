-- uses: incoming_rows
SELECT price_date, product, cents / 100 AS price, seq, count(*) OVER same_key AS n_observations
FROM incoming_rows
WINDOW same_key AS (PARTITION BY price_date, product)
QUALIFY seq = max(seq) OVER same_key
