-- Points per member and calendar day, the day written yyyyMMdd.
SELECT user_nb, strftime(CAST(save_tm AS DATE), '%Y%m%d') AS time, sum(point_amt)::BIGINT AS ecopoint
FROM point_ledger GROUP BY ALL
