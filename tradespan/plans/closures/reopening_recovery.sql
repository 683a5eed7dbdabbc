SELECT shop_id, closed_from, closed_to,
       (sum(n_trans) FILTER (closed_from - trans_date BETWEEN 1 AND 28))::BIGINT AS volume_before,
       (sum(n_trans) FILTER (trans_date - closed_to BETWEEN 1 AND 28))::BIGINT AS volume_after,
       CASE WHEN volume_before > 0 THEN volume_after / volume_before END AS recovery_ratio
FROM closures JOIN daily_volume USING (shop_id)
GROUP BY shop_id, closed_from, closed_to
