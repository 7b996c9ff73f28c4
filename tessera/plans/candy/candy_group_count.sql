SELECT COUNT(*) AS groups FROM (SELECT DISTINCT State, Color FROM candy_counts)
