WITH marked AS (
    SELECT *, sold_at >= lag(sold_at) OVER (PARTITION BY shop_id ORDER BY sold_at) + INTERVAL 720 HOUR AS starts_anew
    FROM receipts
)
SELECT shop_id, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at, count(*) AS n_receipts
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY shop_id ORDER BY sold_at) AS session_no FROM marked)
GROUP BY shop_id, session_no
