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
SELECT ProgramClassCD, ProgramClass_Description, CAST(SUM(duration_seconds) AS BIGINT) AS duration_total
FROM joined
GROUP BY ProgramClassCD, ProgramClass_Description
ORDER BY duration_total DESC NULLS LAST, ProgramClassCD NULLS LAST, ProgramClass_Description NULLS LAST
LIMIT 10
