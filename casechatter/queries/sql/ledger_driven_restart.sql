WITH statuses AS (
    SELECT job_date, etl, arg_max(run_status, update_seq) AS status FROM run_updates
    WHERE run_status IS NOT NULL AND (etl IN (1, 2) OR etl = 3 AND isodow(job_date) = 3) GROUP BY ALL
), dates AS (
    SELECT job_date, bool_or(status NOT IN ('COMPLETED', 'NEVER')) AS is_due,
           count(*) FILTER (etl < 3 AND status = 'COMPLETED') = 2 AS was_complete,
           coalesce(max(status) FILTER (etl = 3), 'NEVER') AS weekly_status
    FROM statuses GROUP BY job_date
)
SELECT week.job_date AS run_date, week.weekly_status AS prior_status, country, day, tweets, confirmed, deaths, recovered
FROM report_totals JOIN feed_counts USING (country, day)
JOIN dates daily ON daily.job_date = day
JOIN dates week ON week.job_date = day - ((isodow(day) + 4) % 7)::INT + 7
WHERE country <> '' AND CASE WHEN week.weekly_status = 'COMPLETED' THEN daily.is_due AND NOT daily.was_complete
                             ELSE week.is_due AND (daily.is_due OR daily.was_complete) END
