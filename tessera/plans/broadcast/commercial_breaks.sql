WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn
        FROM broadcast_logs
    ) WHERE rn = 1
), flagged AS (
    SELECT l.LogServiceID, l.LogDate, l.SequenceNO, l.BroadcastLogID, (TRY_CAST(substr(l.Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(l.Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(l.Duration, 7, 2) AS INTEGER)) AS duration_seconds,
           COALESCE(trim(p.ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL'), false) AS commercial
    FROM latest l LEFT JOIN program_classes p ON p.ProgramClassID = l.ProgramClassID
), runs AS (
    SELECT *, commercial AND NOT COALESCE(lag(commercial) OVER (PARTITION BY LogServiceID, LogDate ORDER BY SequenceNO, BroadcastLogID), false) AS run_start
    FROM flagged
)
SELECT LogServiceID, LogDate,
       COUNT(CASE WHEN run_start THEN 1 END) AS breaks,
       COUNT(CASE WHEN commercial THEN 1 END) AS commercial_entries,
       CAST(COALESCE(SUM(CASE WHEN commercial THEN duration_seconds END), 0) AS BIGINT) AS commercial_seconds
FROM runs GROUP BY LogServiceID, LogDate
