SELECT nullif(lower(trim(r.status, ' ')), '') AS reported_status, d.status AS observed_status, count(*) AS n_days,
       count(DISTINCT d.shop_id) AS n_shops
FROM (SELECT * FROM periods JOIN report_days ON report_day BETWEEN valid_from AND valid_to) d
ASOF JOIN final_reports r ON d.shop_id = r.shop_id AND report_day >= effective_date
GROUP BY 1, 2
