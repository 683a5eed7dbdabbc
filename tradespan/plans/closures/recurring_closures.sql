SELECT c.shop_id, c.closed_from, c.closed_to, earlier.closed_from AS prior_from, earlier.closed_to AS prior_to,
       earlier.shop_id IS NOT NULL OR later.shop_id IS NOT NULL AS is_recurring
FROM closures c
LEFT JOIN closures earlier ON earlier.shop_id = c.shop_id AND c.closed_from - earlier.closed_from BETWEEN 351 AND 379
LEFT JOIN closures later ON later.shop_id = c.shop_id AND later.closed_from - c.closed_from BETWEEN 351 AND 379
