-- Sign-up outcomes and new member ids.
WITH checked AS (
    SELECT s.*,
        CASE WHEN s.user_id IS NULL OR s.user_id = '' THEN 'empty_user_id'
             WHEN s.user_nm IS NULL OR s.user_nm = '' THEN 'empty_user_nm'
             WHEN s.user_id IN (SELECT user_id FROM members WHERE user_id IS NOT NULL) THEN 'taken' END AS early
    FROM signups s
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY submitted_at, signup_id) AS k
    FROM checked WHERE early IS NULL
),
decided AS (
    SELECT c.signup_id, c.user_id, c.submitted_at,
        coalesce(c.early, CASE WHEN f.k = 1 THEN 'admitted' ELSE 'repeated' END) AS outcome
    FROM checked c LEFT JOIN firsts f USING (signup_id)
),
numbered AS (
    SELECT signup_id, (SELECT max(id) FROM members)
        + row_number() OVER (ORDER BY submitted_at, signup_id) AS member_id
    FROM decided WHERE outcome = 'admitted'
)
SELECT d.signup_id, d.user_id, d.outcome, n.member_id::BIGINT AS member_id
FROM decided d LEFT JOIN numbered n USING (signup_id)
