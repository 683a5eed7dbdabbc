SELECT a.*, (trans_date - prev_date)::INT AS gap_days, valid_from, valid_to
FROM (
    SELECT *, lag(trans_date) OVER (
        PARTITION BY shop_id ORDER BY trans_date, loaded_at NULLS LAST, n_trans NULLS LAST
    ) AS prev_date
    FROM activity
) a JOIN periods p ON p.shop_id = a.shop_id AND a.trans_date BETWEEN p.valid_from AND p.valid_to
