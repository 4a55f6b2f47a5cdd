-- Each ledger row with the member's running total, grade and temperature after it.
WITH running AS (
    SELECT user_nb, row_id, save_tm, point_amt,
        sum(point_amt) OVER (PARTITION BY user_nb ORDER BY save_tm, row_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total
    FROM point_ledger
),
graded AS (
    SELECT *,
        CASE WHEN running_total <= 0 THEN 10
             WHEN running_total <= 10 THEN 0 WHEN running_total <= 50 THEN 1 WHEN running_total <= 100 THEN 2
             WHEN running_total <= 200 THEN 3 WHEN running_total <= 500 THEN 4 WHEN running_total <= 1000 THEN 5
             WHEN running_total <= 3000 THEN 6 WHEN running_total <= 10000 THEN 7
             WHEN running_total <= 50000 THEN 8 WHEN running_total <= 100000 THEN 9 ELSE 10 END::INTEGER AS grade
    FROM running
)
SELECT *, printf('%.1f°C', (145 - grade) / 10.0) AS temperature FROM graded
