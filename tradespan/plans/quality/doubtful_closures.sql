WITH all_days AS (
    SELECT *, lag(trans_date) OVER (PARTITION BY shop_id ORDER BY trans_date) AS prev_date
    FROM (
        SELECT shop_id, trans_date FROM shop_days
        UNION SELECT shop_id, local_day FROM receipts
        UNION SELECT shop_id, trans_date FROM final_corrections WHERE change_type = 'upsert'
    )
)
SELECT shop_id, closed_from, closed_to, count(*) - 1 AS witnessed_days,
       max(trans_date - prev_date)::INT AS longest_gap_days, longest_gap_days < 30 AS is_disproved
FROM closures JOIN all_days USING (shop_id)
WHERE trans_date BETWEEN closed_from AND closed_to + 1
GROUP BY shop_id, closed_from, closed_to
HAVING witnessed_days > 0
