SELECT date_id, report_date, status, count(*) AS n_periods, count(shop_id) AS n_with_shop,
       count(DISTINCT shop_id) AS n_shops
FROM report_dates JOIN declared_periods ON report_date BETWEEN valid_from AND valid_to
GROUP BY ALL
