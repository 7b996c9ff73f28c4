WITH n AS (
    SELECT upper(trim(State)) AS State,
           upper(substr(trim(Color), 1, 1)) || lower(substr(trim(Color), 2)) AS Color,
           "Count"
    FROM candy_counts
)
SELECT State, Color, "Count" FROM n
WHERE regexp_full_match(State, '[A-Z]{2}') AND Color IS NOT NULL AND "Count" IS NOT NULL AND "Count" >= 0
