WITH u AS (SELECT DISTINCT * FROM airports)
SELECT Country, COUNT(DISTINCT Id) AS airports,
       COUNT(DISTINCT CASE WHEN IATA_code IS NOT NULL AND IATA_code <> '' AND IATA_code <> '\N' THEN Id END) AS with_iata
FROM u GROUP BY Country
