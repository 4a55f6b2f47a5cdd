-- Per day, members who opened a points page and those of them awarded the same day.
WITH visitors AS (
    SELECT DISTINCT CAST(log_tm AS DATE) AS day, member_id AS user_nb FROM parsed
    WHERE log_kb IN ('ecopoint', 'ecopoint2')
),
earned AS (
    SELECT DISTINCT CAST(submitted_at AS DATE) AS day, user_nb FROM (
        SELECT user_nb, submitted_at FROM photo_outcomes WHERE outcome = 'awarded'
        UNION ALL
        SELECT user_nb, submitted_at FROM receipt_outcomes WHERE outcome = 'awarded'
    )
)
SELECT v.day, count(*) AS visitors, count(e.user_nb) AS converted, count(e.user_nb) / count(*) AS rate
FROM visitors v LEFT JOIN earned e USING (day, user_nb)
GROUP BY v.day
