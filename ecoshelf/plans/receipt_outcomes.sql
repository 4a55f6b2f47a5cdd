-- Outcome and points of each distinct receipt submission, from the text of its first image.
WITH subs AS (
    SELECT DISTINCT ON (submission_id) submission_id, user_nb, submitted_at, try_cast(payload AS JSON) AS j
    FROM receipt_results ORDER BY submission_id
),
tokenized AS (
    SELECT submission_id, user_nb, submitted_at,
        CASE WHEN json_type(j, '$.images') = 'ARRAY' AND json_array_length(j, '$.images') > 0
              AND json_type(j, '$.images[0].fields') = 'ARRAY'
             THEN list_transform(from_json(j -> '$.images[0].fields', '[{"inferText": "VARCHAR"}]'), lambda f: f.inferText)
        END AS tokens
    FROM subs
)
SELECT submission_id, user_nb, submitted_at, tokens,
    coalesce(list_contains(tokens, '무라벨'), false) AS qualifies,
    CASE WHEN tokens IS NULL THEN 'retry' WHEN list_contains(tokens, '무라벨') THEN 'awarded' ELSE 'not_qualified' END AS outcome,
    CASE WHEN list_contains(tokens, '무라벨')
         THEN 10 * (1 + CAST(concat('0x', substr(md5(concat('0:', submission_id::VARCHAR)), 1, 8)) AS BIGINT) % 5)
         ELSE 0 END::BIGINT AS points
FROM tokenized
