SELECT p.shop_id, date_trunc('quarter', report_day)::DATE AS q_start,
       (count(*) FILTER (status = 'open'))::INT AS open_days, (count(*) FILTER (status = 'closed'))::INT AS closed_days,
       count(trans_date)::INT AS trading_days, open_days / count(*) AS open_share
FROM periods p JOIN report_days ON report_day BETWEEN valid_from AND valid_to
LEFT JOIN shop_days d ON d.shop_id = p.shop_id AND trans_date = report_day
GROUP BY p.shop_id, q_start
