WITH daily AS (
    SELECT district_id, day, count(*) AS n_closed
    FROM (SELECT shop_id, closed_from + unnest(range(idle_days))::INT AS day FROM closures) JOIN shops USING (shop_id)
    WHERE district_id IS NOT NULL
    GROUP BY district_id, day
)
SELECT district_id, n_closed AS peak_closed, min(day) AS first_peak_day, count(*) AS peak_days
FROM (SELECT * FROM daily QUALIFY n_closed = max(n_closed) OVER (PARTITION BY district_id))
GROUP BY district_id, n_closed
