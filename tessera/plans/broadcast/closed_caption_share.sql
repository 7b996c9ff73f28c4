WITH log AS (
    SELECT *, (TRY_CAST(substr(Duration, 1, 2) AS INTEGER) * 3600 + TRY_CAST(substr(Duration, 4, 2) AS INTEGER) * 60 + TRY_CAST(substr(Duration, 7, 2) AS INTEGER)) AS duration_seconds
    FROM broadcast_logs
), sums AS (
    SELECT LogServiceID,
           CAST(COALESCE(SUM(CASE WHEN ClosedCaptionID IS NOT NULL THEN duration_seconds END), 0) AS BIGINT) AS duration_captioned,
           CAST(COALESCE(SUM(duration_seconds), 0) AS BIGINT) AS duration_total
    FROM log GROUP BY LogServiceID
)
SELECT *, COALESCE(CAST(duration_captioned AS DOUBLE) / NULLIF(duration_total, 0), 0.0) AS captioned_ratio FROM sums
