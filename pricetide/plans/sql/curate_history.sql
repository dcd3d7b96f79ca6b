-- uses: history_rows, incoming_rows, backup_fields, key_repairs
WITH arrived AS (
    SELECT seq, price_date, coalesce(new_key, product) AS product, cents
    FROM incoming_rows LEFT JOIN key_repairs ON old_key = product
), stored AS (
    SELECT price_date, coalesce(new_key, h.product) AS product,
           arg_min(cents, id) FILTER (cents IS NOT NULL) AS cents
    FROM history_rows h LEFT JOIN key_repairs ON old_key = h.product
    GROUP BY 1, 2
), repairs AS (
    SELECT price_date, product, arg_max(a.cents, seq) AS repair
    FROM stored s JOIN arrived a USING (price_date, product)
    WHERE coalesce(s.cents, 0) = 0 AND a.cents <> 0
    GROUP BY price_date, product
), late AS (
    SELECT price_date, product, arg_min(cents, seq) AS cents
    FROM arrived ANTI JOIN stored USING (price_date, product)
    WHERE price_date NOT IN (SELECT price_date FROM arrived WHERE cents IS NULL)
    GROUP BY price_date, product
), restored AS (
    SELECT price_date, product, round(price * 100)::BIGINT AS cents
    FROM (
        SELECT b.* REPLACE (coalesce(new_key, product) AS product)
        FROM backup_fields b LEFT JOIN key_repairs ON old_key = product
    )
    ANTI JOIN stored USING (price_date, product)
    ANTI JOIN late USING (price_date, product)
    WHERE price IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY price_date, product ORDER BY snapshot_date DESC, line_no
    ) = 1
), merged AS (
    SELECT price_date, product, coalesce(repair, cents) AS cents,
           if(repair IS NULL, 'stored', 'repaired') AS origin
    FROM stored LEFT JOIN repairs USING (price_date, product)
    UNION ALL
    SELECT *, 'late' FROM late
    UNION ALL
    SELECT *, 'backup' FROM restored
), judged AS (
    SELECT *, count(*) FILTER (cents > 0) OVER nearby AS n_neighbours,
           median(cents) FILTER (cents > 0) OVER nearby AS middle,
           cents <> 0 AND n_neighbours >= 3 AND (cents > 3 * middle OR 3 * cents < middle) AS odd
    FROM merged
    WINDOW nearby AS (
        PARTITION BY product ORDER BY price_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT price_date, product, if(odd, NULL, cents / 100) AS price, origin,
       if(odd, cents / 100, NULL) AS rejected_price
FROM judged
