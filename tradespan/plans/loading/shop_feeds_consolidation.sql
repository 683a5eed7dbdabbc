WITH office_dates AS (
    SELECT shop_id, trim(string_split(raw_line, ',')[2], ' "') AS written
    FROM csv_lines
    WHERE reason IS NULL OR reason = 'date'
),
sightings AS (
    SELECT 'activity' AS feed, shop_id, trans_date FROM shop_days
    UNION
    SELECT 'receipt', shop_id, sold_at::DATE FROM receipts
    UNION
    SELECT 'csv', shop_id, try_cast(CASE
        WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d?') THEN written
        WHEN regexp_full_match(written, '\d\d/\d\d/\d{4}') THEN concat_ws('-', written[7:], written[4:5], written[:2])
        WHEN regexp_full_match(written, '\d{8}') THEN concat_ws('-', written[:4], written[5:6], written[7:])
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN written[:10]
    END AS DATE) AS trans_date
    FROM office_dates
    WHERE year(trans_date) > 0
),
pooled AS (
    SELECT *, lag(trans_date) OVER (PARTITION BY shop_id ORDER BY trans_date) AS prev_date
    FROM (SELECT DISTINCT shop_id, trans_date FROM sightings)
),
pooled_periods AS (
    SELECT shop_id, 'closed' AS status, prev_date + 1 AS valid_from, trans_date - 1 AS valid_to
    FROM pooled WHERE trans_date - prev_date >= 30
    UNION ALL
    SELECT shop_id, 'open', trans_date, lead(prev_date, 1, DATE '9999-12-31') OVER (PARTITION BY shop_id ORDER BY trans_date)
    FROM pooled WHERE prev_date IS NULL OR trans_date - prev_date >= 30
)
SELECT p.*, count(*) FILTER (feed = 'activity') AS activity_days, count(*) FILTER (feed = 'receipt') AS receipt_days,
       count(*) FILTER (feed = 'csv') AS csv_days
FROM pooled_periods p LEFT JOIN sightings s ON s.shop_id = p.shop_id AND s.trans_date BETWEEN valid_from AND valid_to
GROUP BY ALL
