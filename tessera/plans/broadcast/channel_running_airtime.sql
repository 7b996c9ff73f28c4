WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), daily AS (
    SELECT LogServiceID, LogDate, CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_day
    FROM log GROUP BY LogServiceID, LogDate
)
SELECT LogServiceID, LogDate, duration_day,
       CAST(SUM(duration_day) OVER (PARTITION BY LogServiceID ORDER BY LogDate) AS BIGINT) AS duration_cumulative
FROM daily
