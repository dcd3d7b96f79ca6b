-- uses: month_to_date, month_movers
WITH days AS (
    SELECT as_of, status <> 'missing_day' AS has_data, change_pct,
           string_agg(entry, ', ' ORDER BY position) FILTER (position <= 6) AS risers,
           string_agg(entry, ', ' ORDER BY position) FILTER (from_end <= 6) AS fallers
    FROM month_to_date LEFT JOIN month_movers USING (as_of)
    WHERE as_of NOT IN (SELECT fecha FROM sent_ledger WHERE canal = 'chat')
    GROUP BY as_of, status, change_pct
), messages (as_of, place, kind, figure, movers) AS (
    SELECT as_of, 1, 'greeting', NULL::DOUBLE, NULL::VARCHAR FROM days
    UNION ALL SELECT as_of, 2, 'no_data', NULL, NULL FROM days WHERE NOT has_data
    UNION ALL SELECT as_of, 3, 'headline', change_pct, NULL FROM days WHERE change_pct IS NOT NULL
    UNION ALL SELECT as_of, 4, 'risers', NULL, coalesce(risers, '') FROM days WHERE has_data
    UNION ALL SELECT as_of, 5, 'fallers', NULL, coalesce(fallers, '') FROM days WHERE has_data
)
SELECT as_of, (row_number() OVER (PARTITION BY as_of ORDER BY place))::INT AS position,
       kind, figure, movers
FROM messages
