-- Every confident detection of each distinct photo submission, with its 0-based position.
WITH subs AS (
    SELECT DISTINCT ON (submission_id) submission_id, try_cast(payload AS JSON) AS j
    FROM photo_results ORDER BY submission_id
),
items AS (
    SELECT submission_id,
        from_json(j -> '$.result', '[{"name": "VARCHAR", "confidence": "DOUBLE"}]') AS arr
    FROM subs WHERE json_type(j, '$.result') = 'ARRAY'
),
flat AS (
    SELECT submission_id, unnest(range(len(arr))) AS position, arr FROM items
)
SELECT submission_id, position::INTEGER AS position, arr[position + 1].name AS name,
    arr[position + 1].confidence AS confidence
FROM flat WHERE arr[position + 1].confidence >= 0.5
