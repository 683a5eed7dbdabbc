SELECT coalesce(shop_format, 'unknown') AS shop_format, count(*) AS n_closures, count(DISTINCT shop_id) AS n_shops,
       list(idle_days ORDER BY idle_days)[(count(*) + 1) // 2] AS median_days,
       list(idle_days ORDER BY idle_days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(idle_days) AS max_days, avg(idle_days) AS mean_days
FROM closures LEFT JOIN shop_register USING (shop_id)
GROUP BY 1
