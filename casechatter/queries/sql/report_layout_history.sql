WITH files AS (
    SELECT *, regexp_extract(file_path, '^(.*)/', 1) AS publisher FROM issues WHERE issue_no = 0 AND report_date IS NOT NULL
), spells AS (
    SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY report_date)
              - row_number() OVER (PARTITION BY publisher, header ORDER BY report_date) AS spell
    FROM files
)
SELECT publisher, header, layout, min(report_date) AS first_day, max(report_date) AS last_day, count(*) AS file_count,
       sum(data_lines)::BIGINT AS data_lines
FROM spells GROUP BY publisher, header, layout, spell
