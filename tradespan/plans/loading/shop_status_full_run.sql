WITH days AS (
    SELECT DISTINCT shop_id, trans_date AS day FROM csv_lines WHERE reason IS NULL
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
SELECT 'dimension_rows' AS item, count(*) AS n FROM history
UNION ALL
SELECT 'shops_that_had_closed_periods', count(DISTINCT shop_id) FROM history WHERE status = 'closed'
UNION ALL
SELECT 'open_' || q_start, count(*)
FROM history JOIN quarter_starts ON q_start BETWEEN valid_from AND valid_to
WHERE status = 'open'
GROUP BY q_start
