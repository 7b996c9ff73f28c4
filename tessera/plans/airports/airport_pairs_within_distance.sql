WITH p AS (SELECT DISTINCT Id, Latitude, Longitude FROM airports WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL)
SELECT a.Id AS id_a, b.Id AS id_b, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.Latitude) - radians(a.Latitude)) / 2), 2)
      + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * pow(sin((radians(b.Longitude) - radians(a.Longitude)) / 2), 2)))) AS distance_km
FROM p a JOIN p b ON a.Id < b.Id
WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.Latitude) - radians(a.Latitude)) / 2), 2)
      + cos(radians(a.Latitude)) * cos(radians(b.Latitude)) * pow(sin((radians(b.Longitude) - radians(a.Longitude)) / 2), 2)))) <= 50.0
