WITH files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS publisher, report_date AS day,
           if(layout IS NULL, 'unknown_header', 'loaded') AS outcome
    FROM issues WHERE report_date IS NOT NULL
), attempts AS (
    SELECT publisher, day, coalesce(original.outcome, 'missing') AS first_outcome,
           if(first_outcome = 'loaded', 'loaded', coalesce(latest.outcome, 'missing')) AS outcome,
           latest.file_path, if(first_outcome = 'loaded', 0, latest.issue_no) AS issue_no
    FROM (SELECT DISTINCT publisher FROM files)
    CROSS JOIN (SELECT unnest(generate_series(DATE '2020-11-25', DATE '2021-01-19', INTERVAL 1 DAY))::DATE AS day)
    LEFT JOIN (FROM files WHERE issue_no = 0) original USING (publisher, day)
    LEFT JOIN (FROM files QUALIFY issue_no = max(issue_no) OVER (PARTITION BY file_path)) latest USING (publisher, day)
)
SELECT publisher, attempts.day, first_outcome, outcome, count(country) AS row_count,
       sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths, sum(recovered)::BIGINT AS recovered
FROM attempts LEFT JOIN issue_rows USING (file_path, issue_no)
GROUP BY ALL
