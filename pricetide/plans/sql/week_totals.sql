-- uses: week_pairs
SELECT monday, count(*) AS n_products, round(sum(s + e) / 2) AS mid,
       round(sum(e - s) * 10000 / nullif(sum(s), 0)) / 100 AS change_pct
FROM week_pairs
GROUP BY monday
