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
), g AS (
    SELECT host, request_ts, line_id,
           CASE WHEN lag(request_ts) OVER w IS NULL
                  OR date_diff('second', lag(request_ts) OVER w, request_ts) > 1800 THEN 1 ELSE 0 END AS new_session
    FROM requests
    WINDOW w AS (PARTITION BY host ORDER BY request_ts, line_id)
), s AS (
    SELECT *, SUM(new_session) OVER (PARTITION BY host ORDER BY request_ts, line_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
), sess AS (
    SELECT host, MIN(request_ts) AS session_start, MAX(request_ts) AS session_end, COUNT(*) AS requests
    FROM s GROUP BY host, sid
), banded AS (
    SELECT CASE WHEN requests <= 1 THEN '1' WHEN requests <= 4 THEN '2-4' WHEN requests <= 9 THEN '5-9' ELSE '10+' END AS requests_band,
           CASE WHEN date_diff('second', session_start, session_end) <= 0 THEN '0 min'
                WHEN date_diff('second', session_start, session_end) <= 299 THEN 'under 5 min'
                WHEN date_diff('second', session_start, session_end) <= 1799 THEN '5-30 min'
                WHEN date_diff('second', session_start, session_end) <= 7199 THEN '30-120 min'
                ELSE '120+ min' END AS length_band,
           requests
    FROM sess
)
SELECT requests_band, length_band, COUNT(*) AS sessions, CAST(SUM(requests) AS BIGINT) AS requests
FROM banded GROUP BY requests_band, length_band
