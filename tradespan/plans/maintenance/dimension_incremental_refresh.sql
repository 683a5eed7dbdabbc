WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day FROM activity WHERE loaded_at < DATE '2022-10-01'
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT shop_id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 30
        UNION ALL
        SELECT shop_id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 30
    )
    WINDOW by_start AS (PARTITION BY shop_id ORDER BY valid_from)
)
SELECT p.*, CASE WHEN old.status IS NULL THEN 'inserted'
                 WHEN old.status = p.status AND old.valid_to = p.valid_to THEN 'kept'
                 ELSE 'updated' END AS change_kind
FROM periods p LEFT JOIN history old ON old.shop_id = p.shop_id AND old.valid_from = p.valid_from
