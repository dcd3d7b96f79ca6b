-- uses: month_to_date, month_movers, day_prices
WITH movers AS (
    SELECT as_of,
           string_agg(entry, ', ' ORDER BY position) FILTER (position <= 4) AS risers,
           string_agg(entry, ', ' ORDER BY position) FILTER (from_end <= 4) AS fallers
    FROM month_movers GROUP BY as_of
), zeros AS (
    SELECT price_date AS as_of, string_agg(product, ', ' ORDER BY product) AS unavailable
    FROM day_prices WHERE cents = 0 GROUP BY price_date
)
SELECT as_of,
       CASE WHEN status = 'missing_day' THEN 'no_data'
            WHEN as_of = last_day(as_of) THEN 'month_end'
            ELSE 'month_to_date' END AS branch,
       change_pct,
       CASE WHEN status <> 'missing_day' THEN coalesce(movers.risers, '') END AS risers,
       CASE WHEN status <> 'missing_day' THEN coalesce(movers.fallers, '') END AS fallers,
       CASE WHEN status <> 'missing_day' THEN coalesce(zeros.unavailable, '') END AS unavailable
FROM month_to_date LEFT JOIN movers USING (as_of) LEFT JOIN zeros USING (as_of)
