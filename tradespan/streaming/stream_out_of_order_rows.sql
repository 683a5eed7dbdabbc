SELECT shop_id, count(*) AS n_rows, count(*) FILTER (trans_date < mark) AS n_behind,
       greatest(max(mark - trans_date), 0)::INT AS max_days_behind
FROM (
    SELECT *, max(trans_date) OVER (
        PARTITION BY shop_id ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM activity
)
GROUP BY shop_id
