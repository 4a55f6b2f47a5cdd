-- Events per 15-minute window and page, counting only events that arrived at most 10 minutes late.
SELECT time_bucket(INTERVAL 15 MINUTE, log_tm) AS window_start,
    time_bucket(INTERVAL 15 MINUTE, log_tm) + INTERVAL 15 MINUTE AS window_end, log_kb, count(*) AS events
FROM parsed WHERE received_at <= log_tm + INTERVAL 10 MINUTE
GROUP BY ALL
