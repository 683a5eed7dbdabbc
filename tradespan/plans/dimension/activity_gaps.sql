SELECT shop_id, trans_date, lag(trans_date) OVER by_date AS prev_date, (trans_date - prev_date)::INT AS gap_days
FROM activity
WINDOW by_date AS (PARTITION BY shop_id ORDER BY trans_date)
