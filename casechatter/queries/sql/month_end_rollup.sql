WITH closing AS (SELECT * FROM stats QUALIFY day = max(day) OVER (PARTITION BY country, report_month))
SELECT report_month AS month, level, CASE WHEN level <> 'world' THEN country END AS country,
       CASE WHEN level = 'state' THEN state END AS state, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered, count(*) AS row_count
FROM (SELECT *, unnest(['state', 'country', 'world']) AS level FROM closing) GROUP BY 1, 2, 3, 4
