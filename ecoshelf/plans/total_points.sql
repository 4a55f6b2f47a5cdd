-- Total points, rows and last award time per user number of the ledger.
SELECT user_nb, sum(point_amt)::BIGINT AS total_points, count(*) AS rows, max(save_tm) AS last_save_tm
FROM point_ledger GROUP BY user_nb
