SELECT shop_format, per_mille, len(gaps) AS n_gaps, gaps[(len(gaps) * per_mille + 999) // 1000] AS gap_days
FROM (
    SELECT coalesce(shop_format, 'unknown') AS shop_format, list(gap_days ORDER BY gap_days) AS gaps,
           unnest([500, 900, 990, 999]) AS per_mille
    FROM shop_gaps LEFT JOIN shop_register USING (shop_id)
    GROUP BY 1
)
