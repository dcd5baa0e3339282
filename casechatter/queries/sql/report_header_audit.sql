SELECT file_path, report_date, header, layout, data_lines,
       CASE WHEN report_date IS NULL THEN 'undated' WHEN layout IS NULL THEN 'unknown_header'
            WHEN data_lines = 0 THEN 'no_data' ELSE 'ok' END AS verdict
FROM issues WHERE issue_no = 0
