SELECT shop_id, max(trans_date) AS last_date, (DATE '2022-12-31' - last_date)::INT AS silent_days,
       max(gap_days) AS longest_gap_days, silent_days >= 30 AS past_threshold
FROM shop_days LEFT JOIN shop_gaps USING (shop_id, trans_date)
WHERE trans_date <= DATE '2022-12-31'
GROUP BY shop_id
HAVING past_threshold OR silent_days > longest_gap_days
