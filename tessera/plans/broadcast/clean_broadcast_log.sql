WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
)
SELECT LogServiceID AS logserviceid, LogDate AS logdate, AudienceTargetAgeID AS audiencetargetageid,
       CategoryID AS categoryid, ClosedCaptionID AS closedcaptionid, ProgramClassID AS programclassid,
       ProgramTitle AS programtitle, Duration AS duration, StartTime AS starttime, EndTime AS endtime,
       ProductionNO AS productionno, LogEntryTs AS logentryts, duration_seconds
FROM log
