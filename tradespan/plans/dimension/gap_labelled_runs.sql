WITH labelled AS (
    SELECT shop_id, trans_date, CASE WHEN gap_days >= 30 THEN 'closed' ELSE 'open' END AS status
    FROM shop_days LEFT JOIN shop_gaps USING (shop_id, trans_date)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY trans_date DESC)
              - row_number() OVER (PARTITION BY shop_id, status ORDER BY trans_date DESC) AS later_days_of_other_status
    FROM labelled
)
SELECT shop_id, status, min(trans_date) AS valid_from,
       CASE WHEN later_days_of_other_status = 0 THEN DATE '9999-12-31' ELSE max(trans_date) END AS valid_to
FROM numbered
GROUP BY shop_id, status, later_days_of_other_status
