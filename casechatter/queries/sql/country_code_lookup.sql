SELECT name AS report_name, code,
       CASE WHEN override IS NOT NULL THEN 'override' WHEN standard IS NOT NULL THEN 'standard' ELSE 'unresolved' END AS method,
       count(*) AS line_count
FROM issue_cells JOIN resolved_names ON name = country WHERE issue_no = 0 GROUP BY ALL
