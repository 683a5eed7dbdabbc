SELECT 'shop_dimension' AS relation_name, *, NULL::DATE AS q_start, NULL::BIGINT AS n_shops FROM periods
UNION ALL BY NAME
SELECT 'shops_ever_closed' AS relation_name, count(DISTINCT shop_id) AS n_shops FROM closures
UNION ALL BY NAME
SELECT 'shops_open_by_quarter' AS relation_name, q_start, count(*) AS n_shops
FROM quarter_starts JOIN periods ON status = 'open' AND q_start BETWEEN valid_from AND valid_to
GROUP BY q_start
