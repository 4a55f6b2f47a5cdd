-- Valid log lines as typed events, identical lines once (smallest log_id).
WITH tok AS (
    SELECT log_id, received_at, line, string_split(line, ' ') AS t FROM activity_log
),
typed AS (
    SELECT log_id, received_at, line, t,
        CASE WHEN regexp_full_match(t[1] || ' ' || t[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(t[1] || ' ' || t[2] AS TIMESTAMP) END AS log_tm,
        CASE WHEN regexp_full_match(t[3], '-?(0|[1-9][0-9]*)') THEN TRY_CAST(t[3] AS BIGINT) END AS member_id,
        CASE WHEN regexp_full_match(t[8], '-?(0|[1-9][0-9]*)') THEN TRY_CAST(t[8] AS INTEGER) END AS age_nb
    FROM tok WHERE line IS NOT NULL AND len(t) = 10
),
valid AS (
    SELECT * FROM typed
    WHERE log_tm IS NOT NULL AND member_id IS NOT NULL AND t[4] IN ('menu_log', 'login_log') AND t[7] = t[3]
      AND (t[8] = 'None' OR age_nb IS NOT NULL)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY log_id) AS k FROM valid
)
SELECT log_id, received_at, log_tm, member_id, t[4] AS message, t[5] AS funcName, t[6] AS log_kb, age_nb,
    nullif(t[9], 'None') AS gender_kb, nullif(t[10], 'None') AS region_kb
FROM ranked WHERE k = 1
