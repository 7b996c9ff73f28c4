SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn FROM broadcast_logs
) WHERE rn = 1
