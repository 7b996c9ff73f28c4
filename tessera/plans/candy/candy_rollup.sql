SELECT State, Color, 0 AS level, CAST(SUM("Count") AS BIGINT) AS total FROM candy_counts GROUP BY State, Color
UNION ALL
SELECT State, NULL, 1, CAST(SUM("Count") AS BIGINT) FROM candy_counts GROUP BY State
UNION ALL
SELECT NULL, NULL, 2, CAST(SUM("Count") AS BIGINT) FROM candy_counts
