WITH silences AS (
    SELECT gap_days, true AS finished FROM shop_gaps
    UNION ALL
    SELECT (SELECT max(trans_date) FROM shop_days) - max(trans_date), false FROM shop_days GROUP BY shop_id
),
lengths AS (
    SELECT l.gap_days::INT AS gap_days, count(*) AS n_at_risk,
           count(*) FILTER (finished AND s.gap_days = l.gap_days) AS n_reopened
    FROM (SELECT DISTINCT gap_days FROM silences WHERE finished AND gap_days >= 30) l
    JOIN silences s ON s.gap_days >= l.gap_days
    GROUP BY l.gap_days
)
SELECT *, product(1 - n_reopened / n_at_risk) OVER (ORDER BY gap_days) AS still_closed FROM lengths
