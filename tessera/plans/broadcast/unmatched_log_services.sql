WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
)
SELECT LogServiceID, COUNT(*) AS lost_rows, CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS lost_seconds
FROM log
WHERE LogServiceID NOT IN (SELECT LogServiceID FROM log_identifiers WHERE PrimaryFG = 1)
GROUP BY LogServiceID
