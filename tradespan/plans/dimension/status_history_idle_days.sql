WITH days AS (
    SELECT shop_id, trans_date AS day FROM shop_days
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY shop_id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT shop_id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 31
        UNION ALL
        SELECT shop_id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 31
    )
    WINDOW by_start AS (PARTITION BY shop_id ORDER BY valid_from)
)
SELECT * FROM history
