SELECT d.delivery_id, d.shop_id, d.delivery_date, d.n_crates, p.status, p.valid_from, p.valid_to
FROM supply_deliveries d
LEFT JOIN periods p ON p.shop_id = d.shop_id AND d.delivery_date BETWEEN p.valid_from AND p.valid_to
