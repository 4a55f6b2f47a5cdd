-- Every (lookup, place) pair within 10 km with the lookup's member, by brute force over all pairs.
WITH pairs AS (
    SELECT r.probe_id, r.user_nb, m.place_id, m.kind,
        2 * asin(least(1.0, sqrt(
            pow(sin((radians(m.lat) - radians(r.lat)) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lng) - radians(r.lng)) / 2), 2)
        ))) AS angle
    FROM resolve_probes r CROSS JOIN place_markers m
)
SELECT probe_id, user_nb, place_id, kind, angle * 3963.2 / 0.621371 AS distance_km
FROM pairs WHERE angle <= 10 * 0.621371 / 3963.2
