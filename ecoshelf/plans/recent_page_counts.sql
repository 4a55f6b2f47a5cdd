-- Events and members per page over the last 15 minutes of the log.
SELECT log_kb, count(*) AS events, count(DISTINCT member_id) AS members FROM (
    SELECT * FROM parsed
    WHERE log_tm BETWEEN (SELECT max(log_tm) FROM parsed) - INTERVAL 15 MINUTE AND (SELECT max(log_tm) FROM parsed)
) GROUP BY log_kb
