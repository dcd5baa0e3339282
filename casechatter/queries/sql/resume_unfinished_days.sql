WITH written AS (
    SELECT day AS job_date, 1 AS etl, country, confirmed, NULL::INT AS tweets FROM report_totals
    UNION ALL SELECT day, 2, country, NULL, tweets FROM feed_counts
), statuses AS (
    SELECT job_date, etl, arg_max(run_status, update_seq) AS status FROM run_updates WHERE run_status IS NOT NULL GROUP BY ALL
)
SELECT job_date, etl, coalesce(status, 'NEVER') AS prior_status, country, confirmed, tweets
FROM written LEFT JOIN statuses USING (job_date, etl)
WHERE job_date BETWEEN DATE '2020-11-25' AND DATE '2021-01-19' AND status IS DISTINCT FROM 'COMPLETED'
