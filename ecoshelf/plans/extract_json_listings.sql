-- One raw listing row per data element of the kurly JSON pages.
WITH docs AS (
    SELECT page_id, fetched_at, try_cast(body AS JSON) AS j FROM shop_pages WHERE source = 'kurly'
),
items AS (
    SELECT page_id, fetched_at,
        from_json(j -> '$.data', '[{"no": "BIGINT", "name": "VARCHAR", "sales_price": "BIGINT", "list_image_url": "VARCHAR"}]') AS arr
    FROM docs WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
),
flat AS (SELECT page_id, fetched_at, unnest(range(1, len(arr) + 1)) AS position, unnest(arr) AS item FROM items)
SELECT page_id, 'kurly' AS source, position::INTEGER AS position, strftime(fetched_at, '%Y%m%d%H%M%S') AS id,
    item.name AS title, '식품' AS category1, '음료' AS category2, NULL::VARCHAR AS category3,
    item.sales_price::VARCHAR AS price, strftime(fetched_at, '%Y%m%d') AS upload_date,
    'https://fresh-k.example/goods/' || item.no::VARCHAR AS link, item.list_image_url AS img_link
FROM flat
