WITH tokens AS (
    SELECT line_id, unnest(string_split(line, chr(9))) AS piece FROM number_lines
)
SELECT CAST(SUM(CAST(trim(piece) AS BIGINT)) AS BIGINT) AS total FROM tokens WHERE piece <> ''
