-- One engagement row per member.
WITH e AS (
    SELECT member_id AS id, count(*) AS events, count(*) FILTER (WHERE message = 'login_log') AS logins,
        count(DISTINCT log_kb) AS pages, min(log_tm) AS first_seen, max(log_tm) AS last_seen
    FROM parsed GROUP BY member_id
),
s AS (SELECT user_nb AS id, count(*) AS searches FROM search_queries GROUP BY user_nb),
p AS (SELECT user_nb AS id, count(*) AS lookups FROM probes GROUP BY user_nb),
l AS (SELECT user_nb AS id, sum(point_amt)::BIGINT AS total_points FROM point_ledger GROUP BY user_nb)
SELECT m.id, coalesce(e.events, 0) AS events, coalesce(e.logins, 0) AS logins, coalesce(e.pages, 0) AS pages,
    e.first_seen, e.last_seen, coalesce(s.searches, 0) AS searches, coalesce(p.lookups, 0) AS lookups, l.total_points
FROM members m LEFT JOIN e USING (id) LEFT JOIN s USING (id) LEFT JOIN p USING (id) LEFT JOIN l USING (id)
