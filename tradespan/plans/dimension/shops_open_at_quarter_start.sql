SELECT q_start, count(*) AS num_shops_open
FROM periods JOIN quarter_starts ON q_start BETWEEN valid_from AND valid_to
WHERE status = 'open'
GROUP BY q_start
