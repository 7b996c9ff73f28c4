SELECT 'BroadcastLogID' AS "column", COUNT(BroadcastLogID) AS count, AVG(BroadcastLogID) AS mean, STDDEV_SAMP(BroadcastLogID) AS stddev, CAST(MIN(BroadcastLogID) AS VARCHAR) AS min, CAST(MAX(BroadcastLogID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'LogServiceID' AS "column", COUNT(LogServiceID) AS count, AVG(LogServiceID) AS mean, STDDEV_SAMP(LogServiceID) AS stddev, CAST(MIN(LogServiceID) AS VARCHAR) AS min, CAST(MAX(LogServiceID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'SequenceNO' AS "column", COUNT(SequenceNO) AS count, AVG(SequenceNO) AS mean, STDDEV_SAMP(SequenceNO) AS stddev, CAST(MIN(SequenceNO) AS VARCHAR) AS min, CAST(MAX(SequenceNO) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'AudienceTargetAgeID' AS "column", COUNT(AudienceTargetAgeID) AS count, AVG(AudienceTargetAgeID) AS mean, STDDEV_SAMP(AudienceTargetAgeID) AS stddev, CAST(MIN(AudienceTargetAgeID) AS VARCHAR) AS min, CAST(MAX(AudienceTargetAgeID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'CategoryID' AS "column", COUNT(CategoryID) AS count, AVG(CategoryID) AS mean, STDDEV_SAMP(CategoryID) AS stddev, CAST(MIN(CategoryID) AS VARCHAR) AS min, CAST(MAX(CategoryID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'ClosedCaptionID' AS "column", COUNT(ClosedCaptionID) AS count, AVG(ClosedCaptionID) AS mean, STDDEV_SAMP(ClosedCaptionID) AS stddev, CAST(MIN(ClosedCaptionID) AS VARCHAR) AS min, CAST(MAX(ClosedCaptionID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'ProgramClassID' AS "column", COUNT(ProgramClassID) AS count, AVG(ProgramClassID) AS mean, STDDEV_SAMP(ProgramClassID) AS stddev, CAST(MIN(ProgramClassID) AS VARCHAR) AS min, CAST(MAX(ProgramClassID) AS VARCHAR) AS max FROM broadcast_logs
UNION ALL
SELECT 'ProgramTitle', COUNT(ProgramTitle), AVG(TRY_CAST(ProgramTitle AS DOUBLE)), STDDEV_SAMP(TRY_CAST(ProgramTitle AS DOUBLE)), MIN(ProgramTitle), MAX(ProgramTitle) FROM broadcast_logs
UNION ALL
SELECT 'Duration', COUNT(Duration), AVG(TRY_CAST(Duration AS DOUBLE)), STDDEV_SAMP(TRY_CAST(Duration AS DOUBLE)), MIN(Duration), MAX(Duration) FROM broadcast_logs
UNION ALL
SELECT 'StartTime', COUNT(StartTime), AVG(TRY_CAST(StartTime AS DOUBLE)), STDDEV_SAMP(TRY_CAST(StartTime AS DOUBLE)), MIN(StartTime), MAX(StartTime) FROM broadcast_logs
UNION ALL
SELECT 'EndTime', COUNT(EndTime), AVG(TRY_CAST(EndTime AS DOUBLE)), STDDEV_SAMP(TRY_CAST(EndTime AS DOUBLE)), MIN(EndTime), MAX(EndTime) FROM broadcast_logs
UNION ALL
SELECT 'ProductionNO', COUNT(ProductionNO), AVG(TRY_CAST(ProductionNO AS DOUBLE)), STDDEV_SAMP(TRY_CAST(ProductionNO AS DOUBLE)), MIN(ProductionNO), MAX(ProductionNO) FROM broadcast_logs
