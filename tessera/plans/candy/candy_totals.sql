SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total
FROM candy_counts GROUP BY State, Color
ORDER BY total DESC NULLS LAST, State NULLS LAST, Color NULLS LAST
LIMIT 60
