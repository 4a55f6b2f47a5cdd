-- Raw listing rows per shop and the first catalog rule that removed them, or kept.
WITH raw AS (
    SELECT source, title FROM listings_wide
    UNION ALL
    SELECT 'ssg', title FROM listings_narrow
),
per_title AS (
    SELECT source, upper(title) AS ut, count(*) AS n FROM raw WHERE title IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT source, row_number() OVER (
        PARTITION BY title, volume
        ORDER BY price_unit NULLS FIRST, id NULLS FIRST, link NULLS FIRST, quantity NULLS FIRST,
                 price NULLS FIRST, img_link NULLS FIRST, source
    ) AS rn
    FROM full_offers
),
counts AS (
    SELECT source, 'null_title' AS reason, count(*) AS rows FROM raw WHERE title IS NULL GROUP BY source
    UNION ALL
    SELECT source, 'duplicate_title', sum(n - 1) FROM per_title GROUP BY source
    UNION ALL
    SELECT source, 'blocklisted', count(*) FROM per_title
    WHERE contains(ut, '유라벨') OR contains(ut, '유/무') OR contains(ut, '랜덤') OR contains(ut, '렌덤발송')
       OR contains(ut, '혼용발송')
    GROUP BY source
    UNION ALL
    SELECT source, 'incomplete', count(*) FROM clean_listings
    WHERE NOT (title IS NOT NULL AND title <> '' AND volume IS NOT NULL AND volume <> ''
               AND quantity IS NOT NULL AND quantity <> '')
    GROUP BY source
    UNION ALL
    SELECT source, 'lost_to_cheaper', count(*) FROM ranked WHERE rn > 1 GROUP BY source
    UNION ALL
    SELECT source, 'kept', count(*) FROM ranked WHERE rn = 1 GROUP BY source
)
SELECT source, reason, sum(rows)::BIGINT AS rows FROM counts GROUP BY source, reason HAVING sum(rows) > 0
