SELECT shop_id::VARCHAR AS shop_id, status, valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to
FROM periods
