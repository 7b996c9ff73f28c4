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
), numbered AS (
    SELECT *, COUNT(CASE WHEN NOT commercial THEN 1 END) OVER (
        PARTITION BY LogServiceID, LogDate ORDER BY SequenceNO, BroadcastLogID ROWS UNBOUNDED PRECEDING) AS programme
    FROM entries
), blocks AS (
    SELECT LogServiceID, LogDate, programme,
           MAX(CASE WHEN NOT commercial THEN ProgramTitle END) AS ProgramTitle,
           SUM(CASE WHEN NOT commercial THEN seconds END) AS programme_seconds,
           SUM(CASE WHEN commercial THEN seconds END) AS commercial_seconds
    FROM numbered WHERE programme > 0 GROUP BY LogServiceID, LogDate, programme
), sums AS (
    SELECT ProgramTitle, COUNT(*) AS airings, CAST(COALESCE(SUM(programme_seconds), 0) AS BIGINT) AS programme_seconds,
           CAST(COALESCE(SUM(commercial_seconds), 0) AS BIGINT) AS commercial_seconds
    FROM blocks GROUP BY ProgramTitle
)
SELECT *, COALESCE(commercial_seconds / nullif(programme_seconds + commercial_seconds, 0), 0.0) AS commercial_ratio FROM sums
