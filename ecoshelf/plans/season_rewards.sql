-- Members with points in a calendar year, their total up to its end and the eco grade of that total.
WITH seasons AS (SELECT DISTINCT year(save_tm)::INTEGER AS season FROM point_ledger),
sums AS (
    SELECT season, user_nb,
        (sum(point_amt) FILTER (WHERE year(save_tm) = season))::BIGINT AS season_points, sum(point_amt)::BIGINT AS total_points
    FROM seasons JOIN point_ledger ON year(save_tm) <= season
    GROUP BY season, user_nb
)
SELECT season, m.id, m.user_id, season_points, total_points,
    CASE WHEN total_points <= 10 THEN 0 WHEN total_points <= 50 THEN 1 WHEN total_points <= 100 THEN 2
         WHEN total_points <= 200 THEN 3 WHEN total_points <= 500 THEN 4 WHEN total_points <= 1000 THEN 5
         WHEN total_points <= 3000 THEN 6 WHEN total_points <= 10000 THEN 7 WHEN total_points <= 50000 THEN 8
         WHEN total_points <= 100000 THEN 9 ELSE 10 END::INTEGER AS grade
FROM sums JOIN members m ON m.id = user_nb
WHERE season_points > 0 AND total_points > 0
