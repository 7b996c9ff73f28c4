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
), hours AS (
    SELECT *, unnest(range(start // 3600, (start + seconds - 1) // 3600 + 1)) AS hour
    FROM entries WHERE commercial AND seconds > 0
)
SELECT LogServiceID, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(hour * 3600) AS TIMESTAMP) AS hour_start,
       CAST(SUM(least(start + seconds, (hour + 1) * 3600) - greatest(start, hour * 3600)) AS BIGINT) AS commercial_seconds,
       COUNT(*) AS entries
FROM hours GROUP BY LogServiceID, hour
