SELECT receipt_id, shop_id, local_day, min(period_id) AS period_id
FROM receipts JOIN declared_periods USING (shop_id)
WHERE status = 'closed' AND local_day BETWEEN valid_from AND valid_to
GROUP BY ALL
