SELECT report_day, count(*) FILTER (days_since < 7) AS active_7d, count(*) FILTER (days_since < 30) AS active_30d,
       count(days_since) AS active_90d
FROM (
    SELECT report_day, shop_id, min(report_day - trans_date) AS days_since
    FROM report_days LEFT JOIN shop_days ON trans_date BETWEEN report_day - 89 AND report_day
    GROUP BY report_day, shop_id
)
GROUP BY report_day
