WITH days AS (
    SELECT shop_id, trans_date AS day FROM shop_days WHERE trans_date <= DATE '2022-12-31'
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
),
silent AS (
    SELECT shop_id, max(day) AS last_day FROM days GROUP BY shop_id HAVING DATE '2022-12-31' - max(day) >= 30
)
SELECT shop_id, status, valid_from, least(valid_to, last_day) AS valid_to FROM history LEFT JOIN silent USING (shop_id)
UNION ALL
SELECT shop_id, 'closed', last_day + 1, DATE '9999-12-31' FROM silent
