WITH d AS (
    SELECT line_id, log_day, line,
           CAST('0x' || substr(md5('42:' || CAST(line_id AS VARCHAR)), 1, 8) AS BIGINT) AS u
    FROM web_log_lines
    WHERE NOT (starts_with(line, 'host') AND contains(line, 'bytes'))
), drawn AS (
    SELECT line_id, log_day, line, CASE WHEN u < 3886247118 THEN 0 WHEN u < 4274871830 THEN 1 WHEN u < 4294303066 THEN 2 WHEN u < 4294950773 THEN 3 WHEN u < 4294966966 THEN 4 WHEN u < 4294967290 THEN 5 WHEN u < 4294967295 THEN 6 WHEN u < 4294967295 THEN 7 WHEN u < 4294967295 THEN 8 WHEN u < 4294967295 THEN 9 WHEN u < 4294967296 THEN 10 ELSE 11 END AS copies FROM d
)
SELECT line_id, log_day, line FROM (SELECT line_id, log_day, line, unnest(range(copies)) AS copy FROM drawn)
