SELECT job_date, etl,
       arg_max(COLUMNS('^(run_status|cluster_id|step_id|submit_time|run_queue|app_.*)$'), update_seq),
       coalesce(list(previous_submit ORDER BY update_seq) FILTER (previous_submit IS NOT NULL), []) AS previous_submits,
       count(*) FILTER (run_status = 'SUBMITTED') AS submissions, max(update_seq) AS last_seq
FROM (SELECT DISTINCT * FROM run_updates) GROUP BY job_date, etl
