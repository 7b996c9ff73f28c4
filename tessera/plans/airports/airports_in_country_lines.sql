WITH s AS (
    SELECT value, regexp_extract_all(value || ',', '((?:[^,"]|"[^"]*")*),', 1) AS f,
           (length(value) - length(replace(value, '"', ''))) % 2 = 0 AS ok
    FROM airport_lines
)
SELECT f[2] || ', ' || f[3] AS value FROM s WHERE ok AND len(f) >= 4 AND f[4] = '"Varnesia"'
