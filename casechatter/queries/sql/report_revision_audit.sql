WITH newest AS (
    SELECT file_path, max(issue_no) AS issue_no FROM issues WHERE layout IS NOT NULL GROUP BY ALL
), signed AS (
    SELECT country, report_date, confirmed, deaths, recovered, 1::BIGINT AS sign FROM issue_rows JOIN newest USING (file_path, issue_no)
    UNION ALL SELECT country, report_date, confirmed, deaths, recovered, -1 FROM report_rows
)
SELECT country, report_date AS day, sum(sign)::BIGINT AS row_change,
       sum(sign * coalesce(confirmed, 0))::BIGINT AS confirmed_change, sum(sign * coalesce(deaths, 0))::BIGINT AS deaths_change,
       sum(sign * coalesce(recovered, 0))::BIGINT AS recovered_change
FROM signed GROUP BY country, report_date
HAVING row_change <> 0 OR confirmed_change <> 0 OR deaths_change <> 0 OR recovered_change <> 0
