SELECT file_name, count(line_id) AS n_lines, count(reason) AS n_invalid,
       min(line_no) FILTER (reason IS NOT NULL) AS first_invalid_line_no,
       n_invalid = 0 AS accepted,
       CASE WHEN accepted THEN n_lines ELSE 0 END AS n_loaded
FROM (SELECT DISTINCT file_name FROM activity_csv_lines) LEFT JOIN csv_lines USING (file_name)
GROUP BY file_name
