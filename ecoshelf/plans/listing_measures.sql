-- Volume, pack count and pack unit of every raw listing row with a title.
WITH raw AS (
    SELECT source, id, title, link FROM listings_wide
    UNION ALL
    SELECT 'ssg', id, title, link FROM listings_narrow
),
m AS (
    SELECT source, id, link, upper(title) AS t FROM raw WHERE title IS NOT NULL
)
SELECT source, id, link,
    replace(replace(regexp_extract(t, '(\d\.\d{1,3}|\d)+(ML|L|리터)', 0), '리터', 'L'), 'L', 'L') AS volume,
    CASE WHEN regexp_extract(t, '\d+(개입|개|입|병|펫|캔|EA|PET|CAN|페트|박스)', 1) = '박스'
         THEN regexp_extract(t, '\d+(개입|개|입|병|펫|캔|EA|PET|CAN|페트|박스)', 0)
         ELSE regexp_extract(regexp_extract(t, '\d+(개입|개|입|병|펫|캔|EA|PET|CAN|페트|박스)', 0), '^\d*', 0) END AS quantity,
    regexp_extract(t, '\d+(개입|개|입|병|펫|캔|EA|PET|CAN|페트|박스)', 1) AS pack_unit
FROM m
