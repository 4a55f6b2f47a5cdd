-- The nearest place of each kind per lookup, ties by place id.
SELECT probe_id, kind, arg_min(place_id, (distance_km, place_id)) AS place_id, min(distance_km) AS distance_km
FROM nearby_pairs GROUP BY probe_id, kind
