WITH days AS (
    SELECT DISTINCT q_start, shop_id, trans_date AS day FROM activity JOIN quarter_starts ON loaded_at < q_start + 7
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY q_start, shop_id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT q_start, shop_id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= 30
        UNION ALL
        SELECT q_start, shop_id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= 30
    )
    WINDOW by_start AS (PARTITION BY q_start, shop_id ORDER BY valid_from)
),
open_then AS (
    SELECT q_start, shop_id, true AS was_open FROM history
    WHERE status = 'open' AND q_start BETWEEN valid_from AND valid_to
),
open_now AS (
    SELECT q_start, shop_id, true AS is_open FROM periods JOIN quarter_starts ON q_start BETWEEN valid_from AND valid_to
    WHERE status = 'open'
)
SELECT q_start, count(was_open) AS first_reported, count(is_open) AS restated,
       count(was_open) FILTER (is_open IS NULL) AS n_removed, count(is_open) FILTER (was_open IS NULL) AS n_added
FROM quarter_starts LEFT JOIN (SELECT * FROM open_then FULL JOIN open_now USING (q_start, shop_id)) USING (q_start)
GROUP BY q_start
