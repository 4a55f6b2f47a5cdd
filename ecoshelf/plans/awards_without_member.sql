-- Awarded submissions whose user number matches no member.
WITH awards AS (
    SELECT submission_id, user_nb, 'photo' AS kind, points FROM photo_outcomes WHERE outcome = 'awarded'
    UNION ALL
    SELECT submission_id, user_nb, 'receipt' AS kind, points FROM receipt_outcomes WHERE outcome = 'awarded'
)
SELECT * FROM awards WHERE user_nb NOT IN (SELECT id FROM members)
