WITH t AS (
    SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total
    FROM candy_counts WHERE Color IS NOT NULL AND "Count" IS NOT NULL GROUP BY State, Color
), r AS (
    SELECT *, row_number() OVER (PARTITION BY State ORDER BY total DESC, Color) AS rn FROM t
)
SELECT State, Color, total FROM r WHERE rn = 1
