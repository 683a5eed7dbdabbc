WITH owned AS (
    SELECT franchisee_id, closures.*, sum(idle_days) OVER (PARTITION BY shop_id) AS closed_days
    FROM closures JOIN shops USING (shop_id)
)
SELECT franchisee_id, a.shop_id AS shop_a, b.shop_id AS shop_b,
       sum(least(a.closed_to, b.closed_to) - greatest(a.closed_from, b.closed_from) + 1)::BIGINT AS shared_days,
       shared_days / (any_value(a.closed_days + b.closed_days) - shared_days) AS overlap_share
FROM owned a JOIN owned b USING (franchisee_id)
WHERE a.shop_id < b.shop_id AND a.closed_from <= b.closed_to AND b.closed_from <= a.closed_to
GROUP BY franchisee_id, shop_a, shop_b
