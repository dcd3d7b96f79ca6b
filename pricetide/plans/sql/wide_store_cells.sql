-- uses: to_long
WITH complete AS (
    SELECT run_id, price_date FROM to_long GROUP BY ALL HAVING count(price) = count(*)
)
SELECT * FROM to_long WHERE run_id IN (SELECT min(run_id) FROM complete GROUP BY price_date)
