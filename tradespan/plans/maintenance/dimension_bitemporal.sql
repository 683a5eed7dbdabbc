WITH builds AS (
    SELECT build, (DATE '2021-01-01' + to_months(3 * build::INT))::DATE AS build_day FROM range(10) t(build)
),
days AS (
    SELECT DISTINCT build, shop_id, trans_date AS day FROM activity JOIN builds ON loaded_at < build_day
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
),
runs AS (
    SELECT shop_id, status, valid_from, valid_to, run, min(build) AS first_build, max(build) AS last_build
    FROM (
        SELECT *, build - row_number() OVER (PARTITION BY shop_id, status, valid_from, valid_to ORDER BY build) AS run
        FROM history
    )
    GROUP BY ALL
)
SELECT shop_id, status, valid_from, valid_to, began.build_day AS known_from,
       coalesce(ended.build_day - 1, DATE '9999-12-31') AS known_to
FROM runs JOIN builds began ON began.build = first_build LEFT JOIN builds ended ON ended.build = last_build + 1
