WITH u AS (SELECT DISTINCT * FROM airports), m AS (
    SELECT Id, Name, Country,
           CASE WHEN (IATA_code IS NULL OR trim(IATA_code) = '' OR IATA_code = '\N') AND (ICAO_code IS NULL OR trim(ICAO_code) = '' OR ICAO_code = '\N') THEN 'both'
                WHEN (IATA_code IS NULL OR trim(IATA_code) = '' OR IATA_code = '\N') THEN 'iata'
                WHEN (ICAO_code IS NULL OR trim(ICAO_code) = '' OR ICAO_code = '\N') THEN 'icao' END AS missing
    FROM u
)
SELECT * FROM m WHERE missing IS NOT NULL
