SELECT * FROM periods ORDER BY shop_id, valid_from
