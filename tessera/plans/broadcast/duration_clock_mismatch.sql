WITH d AS (
    SELECT DISTINCT BroadcastLogID, LogEntryTs, Duration, StartTime, EndTime FROM broadcast_logs
), c AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds,
           (((TRY_CAST(substr(EndTime, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(EndTime, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(EndTime, 7, 2) AS INTEGER)) - (TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(StartTime, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(StartTime, 7, 2) AS INTEGER))) % 86400 + 86400) % 86400 AS clock_seconds
    FROM d
)
SELECT * FROM c
WHERE duration_seconds IS NOT NULL AND ((duration_seconds % 86400) + 86400) % 86400 <> clock_seconds
