WITH neighbours AS (
    SELECT *, lag(status) OVER by_date AS prev_status, lead(effective_date) OVER by_date AS next_date,
           row_number() OVER by_date > 1 AND status IS DISTINCT FROM lag(status) OVER by_date AS changed
    FROM final_reports
    WINDOW by_date AS (PARTITION BY shop_id ORDER BY effective_date)
)
SELECT shop_id, effective_date, status, prev_status,
       count(*) FILTER (changed) OVER (PARTITION BY shop_id ORDER BY effective_date) AS streak,
       count(*) FILTER (changed) OVER (PARTITION BY shop_id) AS max_streak,
       next_date
FROM neighbours
