WITH marked AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY shop_id) AS is_first,
           date_trunc('month', valid_from) AS started
    FROM periods
)
SELECT month_start,
       count(*) FILTER (status = 'open' AND month_start - 1 BETWEEN valid_from AND valid_to) AS open_before,
       count(*) FILTER (started = month_start AND is_first) AS n_new,
       count(*) FILTER (started = month_start AND status = 'closed') AS n_closings,
       count(*) FILTER (started = month_start AND status = 'open' AND NOT is_first) AS n_reopenings,
       count(*) FILTER (status = 'open' AND last_day(month_start) BETWEEN valid_from AND valid_to) AS open_after
FROM (SELECT report_day AS month_start FROM report_days WHERE day(report_day) = 1)
LEFT JOIN marked ON started <= month_start
GROUP BY month_start
