-- Lookups and members that had each place within 10 km.
SELECT m.place_id, m.kind, count(p.probe_id) AS probes, count(DISTINCT p.user_nb) AS members
FROM place_markers m LEFT JOIN nearby_pairs p USING (place_id)
GROUP BY m.place_id, m.kind
