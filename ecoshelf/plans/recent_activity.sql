-- Events of the last 15 minutes of the log.
SELECT * FROM parsed
WHERE log_tm BETWEEN (SELECT max(log_tm) FROM parsed) - INTERVAL 15 MINUTE AND (SELECT max(log_tm) FROM parsed)
