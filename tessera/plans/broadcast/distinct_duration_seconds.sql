SELECT Duration, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS Duration_seconds
FROM (SELECT DISTINCT Duration FROM broadcast_logs)
