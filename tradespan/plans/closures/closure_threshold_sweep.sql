SELECT threshold::INT AS min_gap_days, count(shop_id) AS n_closures, count(DISTINCT shop_id) AS n_shops,
       coalesce(sum(gap_days - 1), 0)::BIGINT AS idle_days
FROM range(2, 121) t(threshold) LEFT JOIN shop_gaps ON gap_days >= threshold
GROUP BY threshold
