-- Areas of 0.1 degree where non-defaulted lookups found no recycling box within 10 km.
WITH unserved AS (
    SELECT * FROM resolve_probes r
    WHERE NOT r.defaulted
      AND r.probe_id NOT IN (SELECT probe_id FROM nearby_pairs WHERE kind = 'recyclebox')
)
SELECT round(floor(lat / 0.1) * 0.1, 6) AS area_lat, round(floor(lng / 0.1) * 0.1, 6) AS area_lng,
    count(*) AS lookups, count(DISTINCT user_nb) AS members
FROM unserved GROUP BY ALL
