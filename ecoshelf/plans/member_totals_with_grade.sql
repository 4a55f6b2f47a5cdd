-- Point total and eco grade per user number of the ledger.
WITH t AS (SELECT user_nb, sum(point_amt)::BIGINT AS total_points FROM point_ledger GROUP BY user_nb)
SELECT user_nb, total_points,
    CASE WHEN total_points <= 0 THEN 10
         WHEN total_points <= 10 THEN 0 WHEN total_points <= 50 THEN 1 WHEN total_points <= 100 THEN 2
         WHEN total_points <= 200 THEN 3 WHEN total_points <= 500 THEN 4 WHEN total_points <= 1000 THEN 5
         WHEN total_points <= 3000 THEN 6 WHEN total_points <= 10000 THEN 7
         WHEN total_points <= 50000 THEN 8 WHEN total_points <= 100000 THEN 9 ELSE 10 END::INTEGER AS grade
FROM t
