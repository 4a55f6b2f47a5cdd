-- Events, members and logins per 15-minute window starting every 5 minutes, on-time events only.
WITH on_time AS (
    SELECT * FROM parsed WHERE received_at <= log_tm + INTERVAL 10 MINUTE
),
placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, log_tm) - INTERVAL (5 * k) MINUTE AS window_start
    FROM on_time, range(3) AS r(k)
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS events,
    count(DISTINCT member_id) AS members, count(*) FILTER (WHERE message = 'login_log') AS logins
FROM placed GROUP BY ALL
