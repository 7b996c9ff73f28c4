WITH latest AS (
    SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS rn FROM broadcast_logs
), entries AS (
    SELECT BroadcastLogID, LogServiceID, LogDate, ProgramTitle,
        (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM latest WHERE rn = 1
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY LogServiceID, ProgramTitle ORDER BY duration_seconds) AS place,
        COUNT(*) OVER (PARTITION BY LogServiceID, ProgramTitle) AS entries
    FROM entries WHERE duration_seconds IS NOT NULL AND ProgramTitle IS NOT NULL
), usual AS (
    SELECT *,
        MAX(CASE WHEN place = (entries + 1) // 2 THEN duration_seconds END)
            OVER (PARTITION BY LogServiceID, ProgramTitle) AS usual_seconds
    FROM ranked
)
SELECT BroadcastLogID, LogServiceID, LogDate, ProgramTitle, duration_seconds, usual_seconds, entries
FROM usual
WHERE entries >= 3 AND (duration_seconds > 3 * usual_seconds OR 3 * duration_seconds < usual_seconds)
