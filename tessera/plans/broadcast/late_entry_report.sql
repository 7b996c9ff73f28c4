SELECT LogServiceID, COUNT(*) AS entries,
       COUNT(CASE WHEN date_diff('day', LogDate, CAST(LogEntryTs AS DATE)) >= 2 THEN 1 END) AS late_entries,
       CAST(MAX(date_diff('day', LogDate, CAST(LogEntryTs AS DATE))) AS INTEGER) AS max_delay_days
FROM broadcast_logs GROUP BY LogServiceID
