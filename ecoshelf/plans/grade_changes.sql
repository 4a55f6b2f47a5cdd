-- Ledger rows at which a member's eco grade changes, with the running total.
WITH running AS (
    SELECT *, sum(point_amt) OVER (PARTITION BY user_nb ORDER BY save_tm, row_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
        row_number() OVER (PARTITION BY user_nb ORDER BY save_tm, row_id) AS n
    FROM point_ledger
),
totals AS (
    SELECT user_nb, row_id, save_tm, running_total::BIGINT AS running_total,
        CASE WHEN n = 1 THEN NULL ELSE running_total - point_amt END AS before_total
    FROM running
),
graded AS (
    SELECT *,
        CASE WHEN before_total IS NULL THEN 0 WHEN before_total <= 0 THEN 10
             WHEN before_total <= 10 THEN 0 WHEN before_total <= 50 THEN 1 WHEN before_total <= 100 THEN 2
             WHEN before_total <= 200 THEN 3 WHEN before_total <= 500 THEN 4 WHEN before_total <= 1000 THEN 5
             WHEN before_total <= 3000 THEN 6 WHEN before_total <= 10000 THEN 7
             WHEN before_total <= 50000 THEN 8 WHEN before_total <= 100000 THEN 9 ELSE 10 END AS grade_before,
        CASE WHEN running_total <= 0 THEN 10
             WHEN running_total <= 10 THEN 0 WHEN running_total <= 50 THEN 1 WHEN running_total <= 100 THEN 2
             WHEN running_total <= 200 THEN 3 WHEN running_total <= 500 THEN 4 WHEN running_total <= 1000 THEN 5
             WHEN running_total <= 3000 THEN 6 WHEN running_total <= 10000 THEN 7
             WHEN running_total <= 50000 THEN 8 WHEN running_total <= 100000 THEN 9 ELSE 10 END AS grade
    FROM totals
)
SELECT user_nb, row_id, save_tm, running_total, grade_before::INTEGER AS grade_before, grade::INTEGER AS grade
FROM graded WHERE grade_before <> grade
