WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn
        FROM broadcast_logs
    ) WHERE rn = 1
), ordered AS (
    SELECT BroadcastLogID, LogServiceID, LogDate, EndTime,
           lead(BroadcastLogID) OVER w AS next_log_id, lead(StartTime) OVER w AS next_start
    FROM latest
    WINDOW w AS (PARTITION BY LogServiceID, LogDate ORDER BY StartTime, BroadcastLogID)
)
SELECT BroadcastLogID, LogServiceID, LogDate, next_log_id,
       (TRY_CAST(substr(next_start, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(next_start, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(next_start, 7, 2) AS INTEGER)) - (TRY_CAST(substr(EndTime, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(EndTime, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(EndTime, 7, 2) AS INTEGER)) AS gap_seconds
FROM ordered WHERE next_log_id IS NOT NULL
