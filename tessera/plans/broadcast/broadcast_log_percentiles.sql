WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), vals AS (
    SELECT 'BroadcastLogID' AS "column", CAST(BroadcastLogID AS BIGINT) AS v FROM log WHERE BroadcastLogID IS NOT NULL
    UNION ALL
    SELECT 'LogServiceID' AS "column", CAST(LogServiceID AS BIGINT) AS v FROM log WHERE LogServiceID IS NOT NULL
    UNION ALL
    SELECT 'SequenceNO' AS "column", CAST(SequenceNO AS BIGINT) AS v FROM log WHERE SequenceNO IS NOT NULL
    UNION ALL
    SELECT 'AudienceTargetAgeID' AS "column", CAST(AudienceTargetAgeID AS BIGINT) AS v FROM log WHERE AudienceTargetAgeID IS NOT NULL
    UNION ALL
    SELECT 'CategoryID' AS "column", CAST(CategoryID AS BIGINT) AS v FROM log WHERE CategoryID IS NOT NULL
    UNION ALL
    SELECT 'ClosedCaptionID' AS "column", CAST(ClosedCaptionID AS BIGINT) AS v FROM log WHERE ClosedCaptionID IS NOT NULL
    UNION ALL
    SELECT 'ProgramClassID' AS "column", CAST(ProgramClassID AS BIGINT) AS v FROM log WHERE ProgramClassID IS NOT NULL
    UNION ALL
    SELECT 'duration_seconds' AS "column", CAST(duration_seconds AS BIGINT) AS v FROM log WHERE duration_seconds IS NOT NULL
), ranked AS (
    SELECT "column", v, row_number() OVER (PARTITION BY "column" ORDER BY v) AS rn, COUNT(*) OVER (PARTITION BY "column") AS n
    FROM vals
), stats AS (
    SELECT "column", MIN(v) AS min,
           MIN(CASE WHEN rn >= GREATEST(1, CEIL(0.1 * n)) THEN v END) AS p10,
           MIN(CASE WHEN rn >= GREATEST(1, CEIL(0.9 * n)) THEN v END) AS p90,
           MAX(v) AS max
    FROM ranked GROUP BY "column"
), names AS (
    SELECT 'BroadcastLogID' AS "column"
    UNION ALL
    SELECT 'LogServiceID' AS "column"
    UNION ALL
    SELECT 'SequenceNO' AS "column"
    UNION ALL
    SELECT 'AudienceTargetAgeID' AS "column"
    UNION ALL
    SELECT 'CategoryID' AS "column"
    UNION ALL
    SELECT 'ClosedCaptionID' AS "column"
    UNION ALL
    SELECT 'ProgramClassID' AS "column"
    UNION ALL
    SELECT 'duration_seconds' AS "column"
)
SELECT names."column", stats.min, stats.p10, stats.p90, stats.max FROM names LEFT JOIN stats USING ("column")
