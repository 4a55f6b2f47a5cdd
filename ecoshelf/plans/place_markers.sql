-- Places with a usable [lng, lat] position, as markers.
WITH pos AS (
    SELECT _id, kind, name, location.coordinates[1] AS lng, location.coordinates[2] AS lat
    FROM places WHERE len(location.coordinates) >= 2
)
SELECT _id AS place_id, kind, name AS title, lat, lng, [lat, lng] AS latlng
FROM pos
WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
