SELECT cohort_start, q_start, count(*) AS cohort_size, count(p.shop_id) AS n_open, count(t.shop_id) AS n_trading
FROM (SELECT shop_id, date_trunc('quarter', min(trans_date))::DATE AS cohort_start FROM shop_days GROUP BY shop_id) s
JOIN quarter_starts ON q_start > cohort_start
LEFT JOIN periods p ON p.shop_id = s.shop_id AND status = 'open' AND q_start BETWEEN valid_from AND valid_to
LEFT JOIN (SELECT DISTINCT shop_id, date_trunc('quarter', trans_date)::DATE AS traded_in FROM shop_days) t
  ON t.shop_id = s.shop_id AND traded_in = q_start
GROUP BY cohort_start, q_start
