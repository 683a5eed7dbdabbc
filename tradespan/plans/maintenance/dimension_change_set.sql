WITH days AS (
    SELECT DISTINCT build, shop_id, trans_date AS day
    FROM activity JOIN (VALUES (DATE '2022-10-01'), (DATE '2022-11-01')) builds(build) ON loaded_at < build
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY build, shop_id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT build, shop_id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 30
        UNION ALL
        SELECT build, shop_id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 30
    )
    WINDOW by_start AS (PARTITION BY build, shop_id ORDER BY valid_from)
)
SELECT shop_id, valid_from,
       CASE WHEN o.status IS NULL THEN 'insert' WHEN n.status IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       o.status AS old_status, o.valid_to AS old_valid_to, n.status AS new_status, n.valid_to AS new_valid_to
FROM (SELECT * FROM history WHERE build = DATE '2022-10-01') o
FULL JOIN (SELECT * FROM history WHERE build = DATE '2022-11-01') n USING (shop_id, valid_from)
WHERE o.status IS DISTINCT FROM n.status OR o.valid_to IS DISTINCT FROM n.valid_to
