WITH row_issues AS (
    SELECT period_id, shop_id, 'incomplete' AS issue FROM declared_periods
    WHERE shop_id IS NULL OR status IS NULL OR valid_from IS NULL OR valid_to IS NULL
    UNION ALL SELECT period_id, shop_id, 'reversed' FROM declared_periods WHERE valid_from > valid_to
    UNION ALL SELECT period_id, shop_id, 'unknown_status' FROM declared_periods WHERE status NOT IN ('open', 'closed')
),
in_sequence AS (
    SELECT *, max(valid_to) OVER (by_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
           lag(status) OVER by_start AS prev_status, lead(period_id) OVER by_start IS NULL AS is_last
    FROM declared_periods ANTI JOIN row_issues USING (period_id)
    WINDOW by_start AS (PARTITION BY shop_id ORDER BY valid_from, period_id)
)
SELECT * FROM row_issues
UNION ALL SELECT period_id, shop_id, 'overlap' FROM in_sequence WHERE valid_from <= reach
UNION ALL SELECT period_id, shop_id, 'hole' FROM in_sequence WHERE valid_from > reach + 1
UNION ALL SELECT period_id, shop_id, 'same_status' FROM in_sequence WHERE status = prev_status
UNION ALL SELECT period_id, shop_id, 'no_current' FROM in_sequence
WHERE is_last AND greatest(reach, valid_to) <> DATE '9999-12-31'
