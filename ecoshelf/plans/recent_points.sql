-- The nine newest ledger rows of every member, time written to the minute.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_nb ORDER BY save_tm DESC, row_id DESC) AS rank
    FROM point_ledger
)
SELECT user_nb, rank::INTEGER AS rank, row_id, strftime(save_tm, '%Y-%m-%d %H:%M') AS save_time, point_amt
FROM ranked WHERE rank <= 9
