-- uses: calendar_days, week_totals
WITH weeks AS (
    SELECT year(as_of)::INT AS week_year, ceil(dayofyear(as_of) / 7)::INT AS number, change_pct, mid
    FROM calendar_days LEFT JOIN week_totals ON monday = as_of
    WHERE isodow(as_of) = 1
)
SELECT week_year, a.number AS week1, b.number AS week2,
       a.change_pct AS change1_pct, b.change_pct AS change2_pct,
       a.mid / 100 AS midpoint1, b.mid / 100 AS midpoint2,
       round((a.mid - b.mid) * 10000 / nullif(b.mid, 0)) / 100 AS difference_pct
FROM weeks a JOIN weeks b USING (week_year)
