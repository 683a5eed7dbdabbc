SELECT shop_id, trans_date, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM csv_lines
WHERE reason IS NULL
GROUP BY ALL
