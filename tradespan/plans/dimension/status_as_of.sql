SELECT date_id, report_date, periods.*
FROM report_dates JOIN periods ON report_date BETWEEN valid_from AND valid_to
