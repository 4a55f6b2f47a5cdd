-- Member sessions cut at more than 30 minutes of inactivity.
WITH ordered AS (
    SELECT *, lag(log_tm) OVER (PARTITION BY member_id ORDER BY log_tm, log_id) AS prev FROM parsed
),
flagged AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR log_tm - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY member_id ORDER BY log_tm, log_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM ordered
)
SELECT member_id, min(log_tm) AS session_start, max(log_tm) AS session_end, count(*) AS events,
    count(DISTINCT log_kb) AS pages, count(*) FILTER (WHERE message = 'login_log') AS logins
FROM flagged GROUP BY member_id, s
