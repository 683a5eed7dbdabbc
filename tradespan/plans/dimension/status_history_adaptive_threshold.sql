WITH days AS (
    SELECT shop_id, greatest(3 * median_gap, 30)::INT AS threshold, trans_date AS day
    FROM shop_days
    LEFT JOIN (SELECT shop_id, quantile_disc(gap_days, 0.5) AS median_gap FROM shop_gaps GROUP BY 1) USING (shop_id)
),
steps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY shop_id, threshold ORDER BY day) AS gap FROM days
),
history AS (
    SELECT *, coalesce(lead(valid_from) OVER by_start - 1, DATE '9999-12-31') AS valid_to
    FROM (
        SELECT shop_id, threshold, 'open' AS status, day AS valid_from FROM steps WHERE gap IS NULL OR gap >= threshold
        UNION ALL
        SELECT shop_id, threshold, 'closed', day - gap::INT + 1 FROM steps WHERE gap >= threshold
    )
    WINDOW by_start AS (PARTITION BY shop_id, threshold ORDER BY valid_from)
)
SELECT shop_id, status, valid_from, valid_to, threshold AS threshold_days FROM history
