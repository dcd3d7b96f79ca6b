SELECT old_key, min(new_key) AS new_key
FROM (
    SELECT lower(replace(raw_name, ' ', '_')) AS old_key,
           lower(replace(fixed_name, ' ', '_')) AS new_key
    FROM name_aliases
)
WHERE old_key <> new_key
GROUP BY old_key
