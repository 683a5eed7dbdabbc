SELECT shop_id, trans_date AS last_date, trans_date + 30 AS alert_date,
       lead(trans_date) OVER (PARTITION BY shop_id ORDER BY trans_date) AS reopened_on
FROM shop_days
QUALIFY alert_date <= coalesce(reopened_on, (SELECT max(trans_date) FROM shop_days))
