-- uses: daily_lists, weekly_report
WITH with_data AS (
    FROM daily_lists WHERE branch <> 'no_data'
), messages (as_of, place, kind, figure, movers) AS (
    SELECT as_of, 1, 'no_data', NULL::DOUBLE, NULL::VARCHAR
    FROM daily_lists WHERE branch = 'no_data'
    UNION ALL SELECT as_of, 2, 'new_month', NULL, NULL FROM with_data WHERE day(as_of) = 1
    UNION ALL SELECT as_of, 3, 'week_over_week', week_over_week_pct, NULL
              FROM weekly_report SEMI JOIN with_data USING (as_of)
    UNION ALL SELECT as_of, 4, 'weekly_change', change_pct, NULL
              FROM weekly_report SEMI JOIN with_data USING (as_of)
    UNION ALL SELECT as_of, 5, 'headline', change_pct, NULL FROM with_data WHERE day(as_of) > 1
    UNION ALL SELECT as_of, 6, 'risers', NULL, risers FROM with_data WHERE day(as_of) > 1
    UNION ALL SELECT as_of, 7, 'fallers', NULL, fallers FROM with_data WHERE day(as_of) > 1
)
SELECT as_of, (row_number() OVER (PARTITION BY as_of ORDER BY place))::INT AS position,
       kind, figure, movers
FROM messages
WHERE (figure IS NOT NULL OR place NOT BETWEEN 3 AND 5)
  AND as_of NOT IN (SELECT fecha FROM sent_ledger WHERE canal = 'feed')
