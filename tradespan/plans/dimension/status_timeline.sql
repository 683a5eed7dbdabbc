SELECT shop_id, trans_date AS event_date, 'open' AS status FROM activity
UNION ALL
SELECT shop_id, closed_from, 'closed' FROM closures
