WITH statuses AS (
    SELECT shop_id, q_start, status, status <> lag(status) OVER (PARTITION BY shop_id ORDER BY q_start) AS changed
    FROM periods JOIN quarter_starts ON q_start BETWEEN valid_from AND valid_to
)
SELECT shop_id,
       max(status) FILTER (q_start = DATE '2021-01-01') AS q1_2021,
       max(status) FILTER (q_start = DATE '2021-04-01') AS q2_2021,
       max(status) FILTER (q_start = DATE '2021-07-01') AS q3_2021,
       max(status) FILTER (q_start = DATE '2021-10-01') AS q4_2021,
       max(status) FILTER (q_start = DATE '2022-01-01') AS q1_2022,
       max(status) FILTER (q_start = DATE '2022-04-01') AS q2_2022,
       max(status) FILTER (q_start = DATE '2022-07-01') AS q3_2022,
       max(status) FILTER (q_start = DATE '2022-10-01') AS q4_2022,
       (count(*) FILTER (changed))::INT AS n_changes
FROM (SELECT DISTINCT shop_id FROM periods) LEFT JOIN statuses USING (shop_id)
GROUP BY shop_id
