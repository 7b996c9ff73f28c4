WITH t AS (
    SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total
    FROM candy_counts WHERE Color IS NOT NULL AND "Count" IS NOT NULL GROUP BY State, Color
)
SELECT State, Color, total,
       COALESCE(CAST(total AS DOUBLE) / NULLIF(SUM(total) OVER (PARTITION BY State), 0), 0.0) AS share
FROM t
