WITH s AS (
    SELECT value, regexp_extract_all(value || ',', '((?:[^,"]|"[^"]*")*),', 1) AS f,
           (length(value) - length(replace(value, '"', ''))) % 2 = 0 AS ok
    FROM airport_lines
)
SELECT TRY_CAST(NULLIF(NULLIF(CASE WHEN length(f[1]) >= 2 AND starts_with(f[1], '"') AND ends_with(f[1], '"') THEN substr(f[1], 2, length(f[1]) - 2) ELSE f[1] END, '\N'), '') AS BIGINT) AS Id,
       NULLIF(NULLIF(CASE WHEN length(f[2]) >= 2 AND starts_with(f[2], '"') AND ends_with(f[2], '"') THEN substr(f[2], 2, length(f[2]) - 2) ELSE f[2] END, '\N'), '') AS Name,
       NULLIF(NULLIF(CASE WHEN length(f[3]) >= 2 AND starts_with(f[3], '"') AND ends_with(f[3], '"') THEN substr(f[3], 2, length(f[3]) - 2) ELSE f[3] END, '\N'), '') AS City,
       NULLIF(NULLIF(CASE WHEN length(f[4]) >= 2 AND starts_with(f[4], '"') AND ends_with(f[4], '"') THEN substr(f[4], 2, length(f[4]) - 2) ELSE f[4] END, '\N'), '') AS Country,
       NULLIF(NULLIF(CASE WHEN length(f[5]) >= 2 AND starts_with(f[5], '"') AND ends_with(f[5], '"') THEN substr(f[5], 2, length(f[5]) - 2) ELSE f[5] END, '\N'), '') AS IATA_code,
       NULLIF(NULLIF(CASE WHEN length(f[6]) >= 2 AND starts_with(f[6], '"') AND ends_with(f[6], '"') THEN substr(f[6], 2, length(f[6]) - 2) ELSE f[6] END, '\N'), '') AS ICAO_code,
       TRY_CAST(NULLIF(NULLIF(CASE WHEN length(f[7]) >= 2 AND starts_with(f[7], '"') AND ends_with(f[7], '"') THEN substr(f[7], 2, length(f[7]) - 2) ELSE f[7] END, '\N'), '') AS DOUBLE) AS Latitude,
       TRY_CAST(NULLIF(NULLIF(CASE WHEN length(f[8]) >= 2 AND starts_with(f[8], '"') AND ends_with(f[8], '"') THEN substr(f[8], 2, length(f[8]) - 2) ELSE f[8] END, '\N'), '') AS DOUBLE) AS Longitude,
       TRY_CAST(NULLIF(NULLIF(CASE WHEN length(f[9]) >= 2 AND starts_with(f[9], '"') AND ends_with(f[9], '"') THEN substr(f[9], 2, length(f[9]) - 2) ELSE f[9] END, '\N'), '') AS DOUBLE) AS Altitude,
       NULLIF(NULLIF(CASE WHEN length(f[10]) >= 2 AND starts_with(f[10], '"') AND ends_with(f[10], '"') THEN substr(f[10], 2, length(f[10]) - 2) ELSE f[10] END, '\N'), '') AS Timezone_DST,
       NULLIF(NULLIF(CASE WHEN length(f[11]) >= 2 AND starts_with(f[11], '"') AND ends_with(f[11], '"') THEN substr(f[11], 2, length(f[11]) - 2) ELSE f[11] END, '\N'), '') AS Timezone_Olson
FROM s WHERE ok AND len(f) = 11 AND regexp_full_match(f[1], '[+-]?[0-9]+')
