-- uses: calendar_days, week_pairs
WITH products AS (
    SELECT as_of, a, b, a IS NOT NULL AND b IS NOT NULL AS common
    FROM (SELECT monday + 7 AS as_of, product, s + e AS a FROM week_pairs)
    FULL JOIN (SELECT monday + 14 AS as_of, product, s + e AS b FROM week_pairs)
        USING (as_of, product)
)
SELECT as_of,
       count(*) FILTER (common) AS n_common,
       count(a) FILTER (NOT common) AS n_entered,
       count(b) FILTER (NOT common) AS n_left,
       round(sum(a - b) * 10000 / nullif(sum(b) FILTER (common), 0)) / 100 AS change_pct
FROM calendar_days LEFT JOIN products USING (as_of)
WHERE isodow(as_of) = 1
GROUP BY as_of
