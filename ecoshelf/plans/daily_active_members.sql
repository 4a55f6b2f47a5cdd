-- Daily events, active members and logged-in members.
SELECT CAST(log_tm AS DATE) AS day, count(*) AS events, count(DISTINCT member_id) AS active,
    count(DISTINCT member_id) FILTER (WHERE message = 'login_log') AS logged_in
FROM parsed GROUP BY ALL
