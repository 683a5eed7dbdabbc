SELECT shop_id, sold_at::DATE AS trans_date, count(*) AS n_trans, min(sold_at) AS first_sold_at,
       max(sold_at) AS last_sold_at
FROM receipts
GROUP BY ALL
