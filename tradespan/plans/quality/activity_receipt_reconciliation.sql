SELECT shop_id, trans_date, n_trans AS n_logged, n_receipts,
       CASE WHEN n_trans IS NULL THEN 'not_logged'
            WHEN n_receipts IS NULL THEN 'no_receipts'
            ELSE 'differs' END AS finding
FROM (SELECT * FROM daily_volume SEMI JOIN receipts USING (shop_id))
FULL JOIN (
    SELECT shop_id, local_day AS trans_date, count(*) AS n_receipts FROM receipts GROUP BY ALL
) USING (shop_id, trans_date)
WHERE n_trans IS DISTINCT FROM n_receipts
