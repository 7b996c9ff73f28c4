WITH u AS (SELECT DISTINCT * FROM airports)
SELECT Timezone_Olson, Timezone_DST, COUNT(DISTINCT Id) AS airports FROM u GROUP BY Timezone_Olson, Timezone_DST
