WITH days AS (
    SELECT * FROM (
        SELECT 'supplier' AS kind, l_suppkey AS id, l_shipdate::DATE AS day, 30 AS threshold FROM lineitem
        UNION SELECT 'customer', o_custkey, o_orderdate::DATE, 30 FROM orders
        UNION SELECT 'user', user_id, ts::DATE, 3 FROM events
    )
    WHERE id IS NOT NULL AND day IS NOT NULL
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY kind, id ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT kind, id, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= threshold
        UNION ALL
        SELECT kind, id, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= threshold
    )
    WINDOW by_start AS (PARTITION BY kind, id ORDER BY valid_from)
)
SELECT kind AS entity_kind, id AS entity_id, status, valid_from, valid_to FROM history
