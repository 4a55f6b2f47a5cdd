-- Receipts repeating an earlier receipt of the same member with an equal token list.
WITH r AS (SELECT * FROM receipt_outcomes WHERE tokens IS NOT NULL),
ranked AS (
    SELECT *, first_value(submission_id) OVER w AS first_id, first_value(outcome) OVER w AS first_outcome
    FROM r
    WINDOW w AS (PARTITION BY user_nb, tokens ORDER BY submitted_at, submission_id)
)
SELECT submission_id, user_nb, first_id AS first_submission_id,
    (outcome = 'awarded' AND first_outcome = 'awarded') AS both_awarded
FROM ranked WHERE submission_id <> first_id
