WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
)
SELECT LogServiceID, LogDate, ProgramTitle, Duration, duration_seconds
FROM log
ORDER BY duration_seconds DESC NULLS LAST, LogServiceID, LogDate, ProgramTitle NULLS LAST, Duration NULLS LAST
LIMIT 10
