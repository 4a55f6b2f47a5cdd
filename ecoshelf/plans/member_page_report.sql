-- The member page for all members: summary, newest nine ledger rows and daily totals.
WITH recent AS (
    SELECT user_nb, list(struct_pack(row_id := row_id, save_time := save_time, point_amt := point_amt) ORDER BY rank) AS recent
    FROM recent_points GROUP BY user_nb
),
daily AS (
    SELECT user_nb, list(struct_pack(time := time, ecopoint := ecopoint) ORDER BY time) AS daily
    FROM daily_points GROUP BY user_nb
)
SELECT s.id, s.user_id, s.user_nm, s.total_points, s.grade, s.temperature,
    coalesce(r.recent, []) AS recent, coalesce(d.daily, []) AS daily
FROM member_summary s LEFT JOIN recent r ON r.user_nb = s.id LEFT JOIN daily d ON d.user_nb = s.id
