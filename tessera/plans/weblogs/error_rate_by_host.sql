WITH f AS (
    SELECT line_id, log_day, line, string_split(line, chr(9)) AS f
    FROM web_log_lines
    WHERE NOT (starts_with(line, 'host') AND contains(line, 'bytes'))
), parsed AS (
    SELECT line_id, log_day, f[1] AS host,
           CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS t,
           trim(f[4]) AS method, trim(f[5]) AS url,
           CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS INTEGER) END AS response,
           CASE WHEN regexp_full_match(trim(f[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS bytes,
           len(f) AS n
    FROM f
), requests AS (
    SELECT line_id, log_day, host, CAST(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(t) AS TIMESTAMP) AS request_ts,
           method, url, response, bytes
    FROM parsed WHERE n >= 7 AND t IS NOT NULL AND response IS NOT NULL
)
SELECT host, COUNT(*) AS requests, COUNT(CASE WHEN response >= 400 THEN 1 END) AS errors,
       CAST(COUNT(CASE WHEN response >= 400 THEN 1 END) AS DOUBLE) / COUNT(*) AS error_ratio
FROM requests GROUP BY host
