WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn
        FROM broadcast_logs
    ) WHERE rn = 1
), spans AS (
    SELECT BroadcastLogID, LogServiceID, LogDate, (TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(StartTime, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(StartTime, 7, 2) AS INTEGER)) AS s, (TRY_CAST(substr(StartTime, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(StartTime, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(StartTime, 7, 2) AS INTEGER)) + (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS e
    FROM latest WHERE (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) IS NOT NULL AND (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) <> 0
), entries AS (
    SELECT LogServiceID, LogDate, COUNT(*) AS entries FROM spans GROUP BY LogServiceID, LogDate
), pairs AS (
    SELECT a.LogServiceID, a.LogDate, COUNT(*) AS overlapping_pairs
    FROM spans a JOIN spans b
      ON a.LogServiceID = b.LogServiceID AND a.LogDate = b.LogDate AND a.BroadcastLogID < b.BroadcastLogID
     AND a.s < b.e AND b.s < a.e
    GROUP BY a.LogServiceID, a.LogDate
)
SELECT entries.LogServiceID, entries.LogDate, entries.entries, COALESCE(pairs.overlapping_pairs, 0) AS overlapping_pairs
FROM entries LEFT JOIN pairs USING (LogServiceID, LogDate)
