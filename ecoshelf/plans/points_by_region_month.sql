-- Points, ledger rows and members per member region and month.
SELECT m.region_kb, strftime(l.save_tm, '%Y-%m') AS month, sum(l.point_amt)::BIGINT AS points,
    count(*) AS rows, count(DISTINCT l.user_nb) AS members
FROM point_ledger l JOIN members m ON m.id = l.user_nb
GROUP BY ALL
