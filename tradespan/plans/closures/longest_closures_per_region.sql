SELECT region_name,
       (row_number() OVER (PARTITION BY region_name ORDER BY idle_days DESC, closed_from, shop_id))::INT AS rank_no,
       shop_id, closed_from, closed_to, idle_days
FROM closures LEFT JOIN shop_register USING (shop_id)
QUALIFY rank_no <= 10
