-- Per day of log time: kept events, late arrivals, extra deliveries and the worst delay in seconds.
WITH deliveries AS (
    SELECT line, count(*) AS n FROM activity_log
    WHERE line IN (SELECT line FROM activity_log WHERE log_id IN (SELECT log_id FROM parsed))
    GROUP BY line
),
kept AS (
    SELECT p.*, d.n FROM parsed p JOIN activity_log a USING (log_id) JOIN deliveries d ON d.line = a.line
)
SELECT CAST(log_tm AS DATE) AS day, count(*) AS events,
    count(*) FILTER (WHERE received_at > log_tm + INTERVAL 10 MINUTE) AS late,
    sum(n - 1)::BIGINT AS duplicates,
    max(epoch_us(received_at) - epoch_us(log_tm)) / 1e6 AS max_delay_s
FROM kept GROUP BY ALL
