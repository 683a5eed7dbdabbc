WITH RECURSIVE links AS (
    SELECT unnest([a.shop_id, b.shop_id]) AS one, unnest([b.shop_id, a.shop_id]) AS other
    FROM shops a JOIN shops b ON a.predecessor_id = b.shop_id
),
reachable AS (
    SELECT shop_id, shop_id AS reached FROM shops
    UNION
    SELECT shop_id, other FROM reachable JOIN links ON one = reached
),
days AS (
    SELECT DISTINCT coalesce(lowest, shop_id) AS site_id, trans_date AS day
    FROM shop_days LEFT JOIN (SELECT shop_id, min(reached) AS lowest FROM reachable GROUP BY shop_id) USING (shop_id)
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY site_id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT site_id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 30
        UNION ALL
        SELECT site_id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 30
    )
    WINDOW by_start AS (PARTITION BY site_id ORDER BY valid_from)
)
SELECT * FROM history
