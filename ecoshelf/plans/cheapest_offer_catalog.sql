-- Cheapest offer per canonical title and volume, over the clean listings of all shops (view clean_listings).
WITH kept AS (
    SELECT * FROM clean_listings
    WHERE title IS NOT NULL AND title <> '' AND volume IS NOT NULL AND volume <> ''
      AND quantity IS NOT NULL AND quantity <> ''
),
priced AS (
    SELECT
        id,
        regexp_replace(volume, '(L|리터)', 'L', 'g') AS volume,
        regexp_replace(quantity, '(개입|개|입|병|펫|캔|EA|PET|CAN|페트)', '', 'g') AS quantity,
        regexp_replace(price, '[,원]', '', 'g') AS price,
        link,
        img_link,
        string_split_regex(regexp_replace(lower(title), '\s+$', ''), '\s') AS words
    FROM kept
),
offers AS (
    SELECT
        id,
        upper(array_to_string(list_filter(words, lambda w, i: list_position(words, w) = i), ' ')) AS title,
        volume, quantity, price,
        CASE WHEN TRY_CAST(quantity AS HUGEINT) > 0 AND TRY_CAST(price AS HUGEINT) IS NOT NULL
             THEN ((200 * TRY_CAST(price AS HUGEINT) + TRY_CAST(quantity AS HUGEINT))
                   // (2 * TRY_CAST(quantity AS HUGEINT))) / 100.0
        END::DOUBLE AS price_unit,
        link, img_link
    FROM priced
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY title, volume
        ORDER BY price_unit NULLS FIRST, id NULLS FIRST, link NULLS FIRST, quantity NULLS FIRST,
                 price NULLS FIRST, img_link NULLS FIRST
    ) AS rn
    FROM offers
)
SELECT id, title, volume, quantity, price, price_unit, link, img_link
FROM ranked
WHERE rn = 1
ORDER BY title, price_unit NULLS FIRST, volume
