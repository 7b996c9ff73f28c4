SELECT State, Color, CAST(SUM("Count") AS BIGINT) AS total FROM candy_counts GROUP BY State, Color
