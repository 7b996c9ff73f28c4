WITH v AS (
    SELECT DISTINCT BroadcastLogID, LogEntryTs, LogServiceID,
           (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS s
    FROM broadcast_logs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs) AS first_rank,
           row_number() OVER (PARTITION BY BroadcastLogID ORDER BY LogEntryTs DESC) AS last_rank,
           COUNT(*) OVER (PARTITION BY BroadcastLogID) AS versions
    FROM v
), per_entry AS (
    SELECT BroadcastLogID, MAX(CASE WHEN last_rank = 1 THEN LogServiceID END) AS LogServiceID, MAX(versions) AS versions,
           MAX(CASE WHEN first_rank = 1 THEN s END) AS first_seconds,
           MAX(CASE WHEN last_rank = 1 THEN s END) AS last_seconds
    FROM ranked GROUP BY BroadcastLogID
)
SELECT LogServiceID, COUNT(*) AS entries,
       COUNT(CASE WHEN versions > 1 THEN 1 END) AS corrected_entries,
       CAST(SUM(versions) AS BIGINT) AS versions,
       COUNT(CASE WHEN versions > 1 AND first_seconds IS DISTINCT FROM last_seconds THEN 1 END) AS changed_durations,
       MAX(CASE WHEN versions > 1 AND first_seconds IS DISTINCT FROM last_seconds THEN abs(last_seconds - first_seconds) END) AS max_change_seconds
FROM per_entry GROUP BY LogServiceID
