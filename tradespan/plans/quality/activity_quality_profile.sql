SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS n_rows,
       count(*) - count(DISTINCT (shop_id, trans_date, n_trans, loaded_at)) AS n_copies,
       count(*) - count(shop_id) AS n_null_shop,
       count(*) - count(trans_date) AS n_null_date,
       count(*) - count(n_trans) AS n_null_trans,
       count(*) FILTER (n_trans <= 0) AS n_not_positive,
       count(*) FILTER (loaded_at::DATE - trans_date > 1) AS n_late,
       count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS n_unlisted
FROM shop_activity
GROUP BY load_month
