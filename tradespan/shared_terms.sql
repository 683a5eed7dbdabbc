-- The terms in which the definitions of the jobs are written.
WITH
activity AS (
    SELECT * FROM shop_activity WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL
),
shop_days AS (
    SELECT DISTINCT shop_id, trans_date FROM activity
),
daily_volume AS (
    SELECT shop_id, trans_date, coalesce(sum(n_trans), 0)::BIGINT AS n_trans
    FROM (SELECT DISTINCT * FROM activity)
    GROUP BY ALL
),
shop_gaps AS (
    SELECT d.shop_id, p.trans_date AS prev_date, d.trans_date, (d.trans_date - p.trans_date)::INT AS gap_days
    FROM shop_days d ASOF JOIN shop_days p ON d.shop_id = p.shop_id AND d.trans_date > p.trans_date
),
closures AS (
    SELECT shop_id, prev_date + 1 AS closed_from, trans_date - 1 AS closed_to, gap_days - 1 AS idle_days
    FROM shop_gaps
    WHERE gap_days >= 30
),
periods AS (
    SELECT shop_id, 'closed' AS status, closed_from AS valid_from, closed_to AS valid_to FROM closures
    UNION ALL
    SELECT o.shop_id, 'open', o.opened, coalesce(min(c.closed_from) - 1, DATE '9999-12-31')
    FROM (
        SELECT shop_id, min(trans_date) AS opened FROM shop_days GROUP BY shop_id
        UNION ALL
        SELECT shop_id, closed_to + 1 FROM closures
    ) o LEFT JOIN closures c ON c.shop_id = o.shop_id AND c.closed_from > o.opened
    GROUP BY o.shop_id, o.opened
),
report_days AS (
    SELECT DATE '2021-01-01' + n::INT AS report_day FROM range(730) t(n)
),
quarter_starts AS (
    SELECT DISTINCT date_trunc('quarter', report_day)::DATE AS q_start FROM report_days
),
shop_register AS (
    SELECT s.shop_id, nullif(lower(trim(s.shop_format, ' ')), '') AS shop_format, s.franchisee_id, s.district_id,
           d.region_name, d.utc_offset_minutes
    FROM shops s LEFT JOIN districts d ON d.district_id = s.district_id
),
receipts AS (
    SELECT DISTINCT receipt_id, shop_id, sold_at,
           (sold_at + to_minutes(coalesce(utc_offset_minutes, 0)))::DATE AS local_day
    FROM till_receipts LEFT JOIN shop_register USING (shop_id)
    WHERE shop_id IS NOT NULL AND sold_at IS NOT NULL
),
final_reports AS (
    SELECT shop_id, effective_date, status
    FROM status_reports
    WHERE shop_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id, effective_date ORDER BY reported_at DESC, report_id DESC) = 1
),
final_corrections AS (
    SELECT shop_id, trans_date, change_type, n_trans
    FROM activity_corrections
    WHERE shop_id IS NOT NULL AND trans_date IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY shop_id, trans_date ORDER BY issued_at DESC, correction_id DESC) = 1
),
csv_lines AS (
    SELECT line_id, file_name, line_no, raw_line,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{1,18}') THEN try_cast(fields[1] AS BIGINT) END AS shop_id,
           CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[2] NOT LIKE '0000%'
                THEN try_cast(fields[2] AS DATE) END AS trans_date,
           CASE WHEN regexp_full_match(fields[3], '-?[0-9]{1,9}') THEN try_cast(fields[3] AS INT) END AS n_trans,
           CASE WHEN len(fields) <> 3 THEN 'field_count'
                WHEN shop_id IS NULL THEN 'shop_id'
                WHEN trans_date IS NULL THEN 'date' END AS reason
    FROM (
        SELECT *, [trim(field, ' "') FOR field IN string_split(raw_line, ',')] AS fields
        FROM activity_csv_lines
        WHERE line_no <> 1
    )
)
