SELECT date_id, report_date, count(*) FILTER (status = 'open') AS n_open,
       count(*) FILTER (status = 'closed') AS n_closed
FROM report_dates LEFT JOIN periods ON report_date BETWEEN valid_from AND valid_to
WHERE report_date IS NOT NULL
GROUP BY date_id, report_date
