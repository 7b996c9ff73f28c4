SELECT Duration,
       TRY_CAST(substr(Duration, 1, 2) AS INTEGER) AS hours,
       TRY_CAST(substr(Duration, 4, 2) AS INTEGER) AS minutes,
       TRY_CAST(substr(Duration, 7, 2) AS INTEGER) AS seconds
FROM (SELECT DISTINCT Duration FROM broadcast_logs)
