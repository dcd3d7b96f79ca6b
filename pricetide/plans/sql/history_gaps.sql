WITH gaps AS (
    SELECT producto AS product, fecha + 1 AS gap_start,
           lead(fecha) OVER (PARTITION BY producto ORDER BY fecha) - 1 AS gap_end
    FROM (SELECT DISTINCT producto, fecha FROM price_history)
    QUALIFY gap_start <= gap_end
)
SELECT product, gap_start, gap_end, gap_end - gap_start + 1 AS n_days, count(fecha) AS n_skipped
FROM gaps
LEFT JOIN (SELECT DISTINCT fecha FROM price_history) ON fecha BETWEEN gap_start AND gap_end
GROUP BY product, gap_start, gap_end
