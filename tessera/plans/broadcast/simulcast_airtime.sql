WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn
        FROM broadcast_logs
    ) WHERE rn = 1
), entries AS (
    SELECT l.LogServiceID, l.LogDate, l.SequenceNO, l.BroadcastLogID, l.ProgramTitle,
           (TRY_CAST(substr(l.Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(l.Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(l.Duration, 7, 2) AS INTEGER)) AS seconds,
           date_diff('day', DATE '1970-01-01', l.LogDate) * 86400 + CAST(substr(l.StartTime, 1, 2) AS INTEGER) * 3600
               + CAST(substr(l.StartTime, 4, 2) AS INTEGER) * 60 + CAST(substr(l.StartTime, 7, 2) AS INTEGER) AS start,
           COALESCE(trim(p.ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL'), false) AS commercial
    FROM latest l LEFT JOIN program_classes p ON p.ProgramClassID = l.ProgramClassID
), programmes AS (
    SELECT * FROM entries WHERE NOT commercial AND ProgramTitle IS NOT NULL AND seconds > 0
)
SELECT a.LogServiceID AS service_a, b.LogServiceID AS service_b, COUNT(*) AS simulcasts,
       CAST(SUM(least(a.start + a.seconds, b.start + b.seconds) - greatest(a.start, b.start)) AS BIGINT) AS shared_seconds
FROM programmes a JOIN programmes b
  ON a.ProgramTitle = b.ProgramTitle AND a.LogServiceID < b.LogServiceID
 AND a.start < b.start + b.seconds AND b.start < a.start + a.seconds
GROUP BY a.LogServiceID, b.LogServiceID
