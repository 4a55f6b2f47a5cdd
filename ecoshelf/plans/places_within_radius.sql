-- Places within 10 km of the home centre.
WITH a AS (
    SELECT *, 2 * asin(least(1.0, sqrt(
            pow(sin((radians(lat) - radians(37.483568434)) / 2), 2)
            + cos(radians(37.483568434)) * cos(radians(lat)) * pow(sin((radians(lng) - radians(126.912583627)) / 2), 2)
        ))) AS angle
    FROM place_markers
)
SELECT place_id, kind, title, lat, lng, angle * 3963.2 / 0.621371 AS distance_km
FROM a WHERE angle <= 10 * 0.621371 / 3963.2
