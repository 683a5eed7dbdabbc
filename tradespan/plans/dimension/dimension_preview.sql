SELECT (row_number() OVER (ORDER BY shop_id, valid_from))::INT AS row_no, *
FROM periods
QUALIFY row_no <= 200
