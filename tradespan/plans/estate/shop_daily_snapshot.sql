SELECT s.shop_id, report_day, status, (report_day - valid_from + 1)::INT AS day_in_period,
       (report_day - trans_date)::INT AS days_since_trade
FROM (SELECT * FROM periods JOIN report_days ON report_day BETWEEN valid_from AND valid_to) s
ASOF JOIN shop_days d ON s.shop_id = d.shop_id AND report_day >= trans_date
