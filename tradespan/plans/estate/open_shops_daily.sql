SELECT report_day, count(*) FILTER (status = 'open') AS n_open, count(*) FILTER (status = 'closed') AS n_closed,
       (SELECT count(*) FROM shop_days WHERE trans_date = report_day) AS n_trading
FROM report_days LEFT JOIN periods ON report_day BETWEEN valid_from AND valid_to
GROUP BY report_day
