WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), joined AS (
    SELECT l.LogServiceID, l.LogDate, l.AudienceTargetAgeID, l.CategoryID, l.ClosedCaptionID, l.ProgramClassID,
           l.ProgramTitle, l.Duration, l.StartTime, l.EndTime, l.ProductionNO, l.LogEntryTs, l.duration_seconds,
           i.LogIdentifierID, c.CategoryCD, c.EnglishDescription AS Category_Description,
           p.ProgramClassCD, p.EnglishDescription AS ProgramClass_Description
    FROM log l
    JOIN log_identifiers i ON i.LogServiceID = l.LogServiceID AND i.PrimaryFG = 1
    LEFT JOIN categories c ON c.CategoryID = l.CategoryID
    LEFT JOIN program_classes p ON p.ProgramClassID = l.ProgramClassID
)
SELECT LogIdentifierID,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'COM' THEN duration_seconds END), 0) AS BIGINT) AS COM,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'PRC' THEN duration_seconds END), 0) AS BIGINT) AS PRC,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'PGI' THEN duration_seconds END), 0) AS BIGINT) AS PGI,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'PRO' THEN duration_seconds END), 0) AS BIGINT) AS PRO,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'LOC' THEN duration_seconds END), 0) AS BIGINT) AS LOC,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'SPO' THEN duration_seconds END), 0) AS BIGINT) AS SPO,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'MER' THEN duration_seconds END), 0) AS BIGINT) AS MER,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) = 'SOL' THEN duration_seconds END), 0) AS BIGINT) AS SOL,
       CAST(COALESCE(SUM(CASE WHEN trim(ProgramClassCD) IN ('COM', 'PRC', 'PGI', 'PRO', 'LOC', 'SPO', 'MER', 'SOL') THEN NULL ELSE duration_seconds END), 0) AS BIGINT) AS other_seconds
FROM joined
GROUP BY LogIdentifierID
