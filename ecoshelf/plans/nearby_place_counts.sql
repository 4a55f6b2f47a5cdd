-- Shops and recycling boxes within 10 km of each lookup.
SELECT r.probe_id, r.defaulted,
    count(p.place_id) FILTER (WHERE p.kind = 'zerowasteshop') AS zerowasteshop,
    count(p.place_id) FILTER (WHERE p.kind = 'recyclebox') AS recyclebox
FROM resolve_probes r LEFT JOIN nearby_pairs p USING (probe_id)
GROUP BY r.probe_id, r.defaulted
