-- New ledger rows: awarded submissions of existing members whose submission id is not yet a ledger row id.
WITH awards AS (
    SELECT submission_id, user_nb, submitted_at, points FROM photo_outcomes WHERE outcome = 'awarded'
    UNION ALL
    SELECT submission_id, user_nb, submitted_at, points FROM receipt_outcomes WHERE outcome = 'awarded'
)
SELECT submission_id AS row_id, user_nb, submitted_at AS save_tm, points AS point_amt
FROM awards
WHERE user_nb IN (SELECT id FROM members)
  AND submission_id NOT IN (SELECT row_id FROM point_ledger)
