SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total
FROM candy_counts WHERE State = 'CA' GROUP BY State, Color
ORDER BY total DESC NULLS LAST, Color NULLS LAST
LIMIT 10
