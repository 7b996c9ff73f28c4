SELECT DISTINCT * FROM broadcast_logs
