SELECT 'log_identifiers' AS dimension, CAST(LogServiceID AS BIGINT) AS key_value, COUNT(*) AS copies
FROM log_identifiers WHERE PrimaryFG = 1 GROUP BY LogServiceID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'categories', CAST(CategoryID AS BIGINT), COUNT(*) FROM categories GROUP BY CategoryID HAVING COUNT(*) >= 2
UNION ALL
SELECT 'program_classes', CAST(ProgramClassID AS BIGINT), COUNT(*) FROM program_classes GROUP BY ProgramClassID HAVING COUNT(*) >= 2
