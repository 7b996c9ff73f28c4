WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), joined AS (
    SELECT i.LogIdentifierID, CAST(l.LogDate - CAST(isodow(l.LogDate) - 1 AS INTEGER) AS DATE) AS week_start, l.duration_seconds, p.ProgramClassCD
    FROM log l
    JOIN log_identifiers i ON i.LogServiceID = l.LogServiceID AND i.PrimaryFG = 1
    LEFT JOIN categories c ON c.CategoryID = l.CategoryID
    LEFT JOIN program_classes p ON p.ProgramClassID = l.ProgramClassID
)
SELECT LogIdentifierID, week_start,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL') THEN duration_seconds END), 0) AS BIGINT) AS duration_commercial,
       CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total,
       COALESCE(CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL') THEN duration_seconds END), 0) AS DOUBLE)
                / NULLIF(COALESCE(SUM(duration_seconds), 0), 0), 0.0) AS commercial_ratio
FROM joined
GROUP BY LogIdentifierID, week_start
