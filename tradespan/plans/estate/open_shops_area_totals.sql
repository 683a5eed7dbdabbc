WITH statuses AS (
    SELECT q_start, region_name, district_id, status
    FROM periods JOIN quarter_starts ON q_start BETWEEN valid_from AND valid_to LEFT JOIN shop_register USING (shop_id)
)
SELECT q_start, area_level, region_name, district_id,
       count(*) FILTER (status = 'open') AS n_open, count(*) FILTER (status = 'closed') AS n_closed
FROM (
    SELECT 'district' AS area_level, * FROM statuses
    UNION ALL SELECT 'region', q_start, region_name, NULL, status FROM statuses
    UNION ALL SELECT 'total', q_start, NULL, NULL, status FROM statuses
)
GROUP BY ALL
