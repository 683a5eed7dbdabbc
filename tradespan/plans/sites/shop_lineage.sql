WITH RECURSIVE descendants AS (
    SELECT shop_id, shop_id AS root_id, 0 AS depth,
           CASE WHEN predecessor_id IS NULL THEN 'complete' ELSE 'unlisted' END AS outcome
    FROM shops
    WHERE predecessor_id IS NULL OR predecessor_id NOT IN (SELECT shop_id FROM shops)
    UNION ALL
    SELECT s.shop_id, root_id, depth + 1, outcome FROM descendants d JOIN shops s ON s.predecessor_id = d.shop_id
)
SELECT shop_id, root_id, depth, coalesce(outcome, 'loop') AS outcome FROM shops LEFT JOIN descendants USING (shop_id)
