SELECT 'Q' || quarter(q_start) || ' ' || year(q_start) AS quarter, q_start::DATE AS q_start
FROM (
    SELECT unnest(generate_series(date_trunc('quarter', min(trans_date)), max(trans_date), INTERVAL 3 MONTH)) AS q_start
    FROM activity
)
