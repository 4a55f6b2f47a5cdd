-- Every member with total points, eco grade and temperature.
WITH totals AS (SELECT user_nb, sum(point_amt)::BIGINT AS total_points FROM point_ledger GROUP BY user_nb),
graded AS (
    SELECT m.id, m.user_id, m.user_nm, m.age_nb, m.gender_kb, m.region_kb, t.total_points,
        CASE WHEN t.total_points IS NULL THEN 0 WHEN t.total_points <= 0 THEN 10
             WHEN t.total_points <= 10 THEN 0 WHEN t.total_points <= 50 THEN 1 WHEN t.total_points <= 100 THEN 2
             WHEN t.total_points <= 200 THEN 3 WHEN t.total_points <= 500 THEN 4 WHEN t.total_points <= 1000 THEN 5
             WHEN t.total_points <= 3000 THEN 6 WHEN t.total_points <= 10000 THEN 7
             WHEN t.total_points <= 50000 THEN 8 WHEN t.total_points <= 100000 THEN 9 ELSE 10 END::INTEGER AS grade
    FROM members m LEFT JOIN totals t ON t.user_nb = m.id
)
SELECT *, printf('%.1f°C', (145 - grade) / 10.0) AS temperature FROM graded
