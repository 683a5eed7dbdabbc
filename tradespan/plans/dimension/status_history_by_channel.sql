WITH days AS (
    SELECT DISTINCT shop_id, lower(trim(channel, ' ')) AS channel, sold_at::DATE AS day
    FROM till_receipts
    WHERE shop_id IS NOT NULL AND sold_at IS NOT NULL AND trim(channel, ' ') <> ''
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY shop_id, channel ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT shop_id, channel, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 30
        UNION ALL
        SELECT shop_id, channel, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 30
    )
    WINDOW by_start AS (PARTITION BY shop_id, channel ORDER BY valid_from)
)
SELECT * FROM history
