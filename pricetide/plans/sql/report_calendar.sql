-- uses: calendar_days
SELECT as_of,
       as_of IN (SELECT fecha FROM price_history) AS has_data,
       date_trunc('month', as_of)::DATE AS month_start,
       last_day(as_of) AS month_end,
       last_day(as_of) + 1 AS next_month_start,
       day(as_of) = 1 AS is_month_start,
       as_of = last_day(as_of) AS is_month_end,
       isodow(as_of) = 1 AS is_monday,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(as_of)] AS month_name,
       week(as_of)::INT AS iso_week,
       week(as_of - 7)::INT AS previous_iso_week,
       date_trunc('week', as_of)::DATE AS week_start,
       week_start - 7 AS last_week_start,
       week_start - 1 AS last_week_end,
       strftime(as_of, '%W')::INT AS numbered_week
FROM calendar_days
