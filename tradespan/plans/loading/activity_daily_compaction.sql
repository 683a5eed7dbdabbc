SELECT shop_id, trans_date, count(*) AS n_rows, count(DISTINCT (a.n_trans, loaded_at)) AS n_uploads,
       any_value(v.n_trans) AS n_trans, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM activity a JOIN daily_volume v USING (shop_id, trans_date)
GROUP BY shop_id, trans_date
