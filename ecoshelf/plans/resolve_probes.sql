-- Each lookup's position: trimmed finite decimals in range, else the home centre for both coordinates.
WITH parsed AS (
    SELECT probe_id, user_nb,
        regexp_replace(userLat, '^\s+|\s+$', '', 'g') AS tlat,
        regexp_replace(userLng, '^\s+|\s+$', '', 'g') AS tlng
    FROM probes
),
valued AS (
    SELECT probe_id, user_nb,
        CASE WHEN regexp_full_match(tlat, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tlat AS DOUBLE) END AS plat,
        CASE WHEN regexp_full_match(tlng, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tlng AS DOUBLE) END AS plng
    FROM parsed
),
checked AS (
    SELECT *, coalesce(isfinite(plat) AND isfinite(plng) AND plat BETWEEN -90 AND 90 AND plng BETWEEN -180 AND 180, false) AS ok
    FROM valued
)
SELECT probe_id, user_nb,
    CASE WHEN ok THEN plat ELSE 37.483568434 END AS lat,
    CASE WHEN ok THEN plng ELSE 126.912583627 END AS lng,
    NOT ok AS defaulted
FROM checked
