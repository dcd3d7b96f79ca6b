WITH RECURSIVE ending (raw_name, final_name, hops) AS (
    SELECT raw_name, fixed_name, 1
    FROM name_aliases WHERE fixed_name NOT IN (SELECT raw_name FROM name_aliases)
    UNION ALL
    SELECT a.raw_name, final_name, hops + 1
    FROM ending e JOIN name_aliases a ON a.fixed_name = e.raw_name
)
SELECT raw_name, if(hops IS NULL, 'loop', 'ok') AS status, final_name, hops
FROM name_aliases LEFT JOIN ending USING (raw_name)
