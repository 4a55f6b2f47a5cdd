-- Daily submissions, members and points per kind and outcome.
WITH all_outcomes AS (
    SELECT user_nb, submitted_at, outcome, points, 'photo' AS kind FROM photo_outcomes
    UNION ALL
    SELECT user_nb, submitted_at, outcome, points, 'receipt' AS kind FROM receipt_outcomes
)
SELECT CAST(submitted_at AS DATE) AS day, kind, outcome, count(*) AS submissions,
    count(DISTINCT user_nb) AS members, sum(points)::BIGINT AS points
FROM all_outcomes GROUP BY ALL
