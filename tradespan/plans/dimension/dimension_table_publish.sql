SELECT *, (row_number() OVER (PARTITION BY shop_id ORDER BY valid_from))::INT AS version_no,
       valid_from = max(valid_from) OVER (PARTITION BY shop_id) AS is_current,
       shop_id || '/' || valid_from AS period_key
FROM periods
