SELECT shop_id, shop_id IN (SELECT shop_id FROM shops) AS is_listed, first_date, last_date,
       coalesce(d.n, 0) AS trading_days, coalesce(c.n, 0) AS n_closures, coalesce(idle, 0)::BIGINT AS closed_days,
       coalesce(longest, 0) AS longest_closure_days
FROM (SELECT shop_id FROM shops UNION SELECT shop_id FROM shop_days)
LEFT JOIN (
    SELECT shop_id, min(trans_date) AS first_date, max(trans_date) AS last_date, count(*) AS n FROM shop_days GROUP BY 1
) d USING (shop_id)
LEFT JOIN (
    SELECT shop_id, count(*) AS n, sum(idle_days) AS idle, max(idle_days) AS longest FROM closures GROUP BY 1
) c USING (shop_id)
