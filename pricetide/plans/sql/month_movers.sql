-- uses: month_pairs
SELECT as_of, position, n - position + 1 AS from_end,
       printf('%s%.2f%% para %s', chr(10), change_pct, replace(product, '_', ' ')) AS entry
FROM (
    SELECT *, round((e - s) * 10000 / s) / 100 AS change_pct,
           count(*) OVER (PARTITION BY as_of) AS n,
           row_number() OVER (
               PARTITION BY as_of ORDER BY e::HUGEINT * 1000000000000000000000000 // s DESC, product
           ) AS position
    FROM month_pairs
)
WHERE change_pct <> 0
