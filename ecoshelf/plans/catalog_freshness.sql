-- Per shop: catalog rows, those whose offer was seen unchanged on the latest crawl day of any shop, and its own latest day.
WITH raw AS (
    SELECT source, id, link, price FROM listings_wide UNION ALL SELECT 'ssg', id, link, price FROM listings_narrow
),
dated AS (
    SELECT source, link, regexp_replace(price, '[,원]', '', 'g') AS price,
        CASE WHEN regexp_full_match(substr(id, 1, 8), '[0-9]{8}') THEN try_strptime(substr(id, 1, 8), '%Y%m%d')::DATE END AS day
    FROM raw
),
chosen AS (
    SELECT *, row_number() OVER (PARTITION BY title, volume ORDER BY price_unit NULLS FIRST, id NULLS FIRST,
        link NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST, img_link NULLS FIRST, source) AS place
    FROM full_offers
),
judged AS (
    SELECT c.source, EXISTS (
        SELECT 1 FROM dated d WHERE d.source = c.source AND d.link = c.link AND d.price IS NOT DISTINCT FROM c.price
            AND d.day = (SELECT max(day) FROM dated)) AS fresh
    FROM chosen c WHERE place = 1
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE fresh) AS fresh, count(*) FILTER (WHERE fresh) / count(*) AS share,
    (SELECT max(day) FROM dated d WHERE d.source = judged.source) AS last_day
FROM judged GROUP BY source
