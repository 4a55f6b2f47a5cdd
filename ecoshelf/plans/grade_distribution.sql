-- Members per eco grade, and how many of them have ledger rows.
SELECT grade, count(*) AS members, count(total_points) AS with_points FROM member_summary GROUP BY grade
