WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), totals AS (
    SELECT LogServiceID, ProgramTitle, CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total
    FROM log WHERE ProgramTitle IS NOT NULL GROUP BY LogServiceID, ProgramTitle
), ranked AS (
    SELECT LogServiceID, CAST(row_number() OVER (PARTITION BY LogServiceID ORDER BY duration_total DESC, ProgramTitle) AS INTEGER) AS rank,
           ProgramTitle, duration_total
    FROM totals
)
SELECT * FROM ranked WHERE rank <= 3
