-- uses: daily_lists, report_calendar, day_prices
SELECT as_of, month_name, change_pct,
       risers.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS risers_html,
       fallers.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') AS fallers_html,
       CASE WHEN branch <> 'no_data'
            THEN (SELECT count(*) FROM day_prices WHERE price_date = as_of AND cents = 0)
       END AS n_unavailable,
       as_of NOT IN (SELECT fecha FROM sent_ledger WHERE canal = 'feed') AS feed_pending
FROM daily_lists JOIN report_calendar USING (as_of)
