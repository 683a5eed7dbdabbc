SELECT p.shop_id, status, valid_from, valid_to, count(trans_date) AS trading_days, max(trans_date) AS last_trans_date
FROM periods p LEFT JOIN shop_days d ON d.shop_id = p.shop_id AND trans_date BETWEEN valid_from AND valid_to
GROUP BY ALL
