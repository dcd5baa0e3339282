SELECT country, report_date AS day, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered, count(*) FILTER (issue_no > 0) AS reissued_rows
FROM issue_rows
JOIN (SELECT file_path, max(issue_no) AS issue_no FROM issues WHERE layout IS NOT NULL GROUP BY ALL) USING (file_path, issue_no)
GROUP BY country, report_date
