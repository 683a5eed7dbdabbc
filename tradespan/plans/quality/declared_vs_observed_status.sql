WITH disagreements AS (
    SELECT shop_id, report_day,
           CASE status WHEN 'closed' THEN 'undeclared_closure' ELSE 'open_while_declared_closed' END AS finding
    FROM periods p JOIN report_days ON report_day BETWEEN valid_from AND valid_to
    WHERE (status = 'closed') <> EXISTS (
        SELECT 1 FROM declared_periods d
        WHERE d.shop_id = p.shop_id AND d.status = 'closed' AND report_day BETWEEN d.valid_from AND d.valid_to
    )
)
SELECT shop_id, finding, min(report_day) AS first_day, max(report_day) AS last_day
FROM (
    SELECT *, report_day - (row_number() OVER (PARTITION BY shop_id, finding ORDER BY report_day))::INT AS run
    FROM disagreements
)
GROUP BY shop_id, finding, run
