WITH u AS (SELECT DISTINCT * FROM airports), r AS (
    SELECT Country, CAST(row_number() OVER (PARTITION BY Country ORDER BY Altitude DESC, Id) AS INTEGER) AS rank, Id, Name, Altitude
    FROM u WHERE Country IS NOT NULL AND Altitude IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3
