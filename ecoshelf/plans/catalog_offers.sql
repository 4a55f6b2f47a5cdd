-- Priced offers of all shops just before the per-product choice, with their shop.
WITH kept AS (
    SELECT * FROM clean_listings
    WHERE title IS NOT NULL AND title <> '' AND volume IS NOT NULL AND volume <> ''
      AND quantity IS NOT NULL AND quantity <> ''
),
priced AS (
    SELECT source, id,
        regexp_replace(volume, '(L|리터)', 'L', 'g') AS volume,
        regexp_replace(quantity, '(개입|개|입|병|펫|캔|EA|PET|CAN|페트)', '', 'g') AS quantity,
        regexp_replace(price, '[,원]', '', 'g') AS price,
        string_split_regex(regexp_replace(lower(title), '\s+$', ''), '\s') AS words
    FROM kept
)
SELECT source, id,
    upper(array_to_string(list_filter(words, lambda w, i: list_position(words, w) = i), ' ')) AS title,
    volume,
    CASE WHEN TRY_CAST(quantity AS HUGEINT) > 0 AND TRY_CAST(price AS HUGEINT) IS NOT NULL
         THEN ((200 * TRY_CAST(price AS HUGEINT) + TRY_CAST(quantity AS HUGEINT))
               // (2 * TRY_CAST(quantity AS HUGEINT))) / 100.0
    END::DOUBLE AS price_unit
FROM priced
