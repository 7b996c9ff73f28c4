WITH tokens AS (
    SELECT line_id, unnest(string_split(line, chr(9))) AS piece FROM number_lines
), ints AS (
    SELECT CAST(trim(piece) AS BIGINT) AS v FROM tokens WHERE regexp_full_match(trim(piece), '[+-]?[0-9]+')
)
SELECT COUNT(v) AS tokens, COUNT(DISTINCT v) AS distinct_values, MIN(v) AS min_value, MAX(v) AS max_value,
       AVG(v) AS mean_value
FROM ints
