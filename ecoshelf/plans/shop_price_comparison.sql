-- Each shop's lowest unit price per product sold by two or more shops, densely ranked.
WITH per_shop AS (
    SELECT title, volume, source, min(price_unit) AS min_price_unit, count(*) AS offers
    FROM offers GROUP BY title, volume, source
),
shared AS (
    SELECT *, count(*) OVER (PARTITION BY title, volume) AS shops FROM per_shop
)
SELECT title, volume, source, min_price_unit, offers,
    dense_rank() OVER (PARTITION BY title, volume ORDER BY min_price_unit ASC NULLS LAST)::INTEGER AS shop_rank
FROM shared WHERE shops >= 2
