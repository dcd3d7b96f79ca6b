-- uses: month_pairs
SELECT date_trunc('month', as_of)::DATE AS month_start, product,
       s / 100 AS start_price, e / 100 AS end_price,
       s / sum(s) OVER basket AS weight, (e - s) / sum(s) OVER basket * 100 AS points
FROM month_pairs
WHERE as_of = last_day(as_of)
WINDOW basket AS (PARTITION BY as_of)
QUALIFY sum(s) OVER basket <> 0
