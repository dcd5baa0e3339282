SELECT day, count(*) AS country_count, sum(confirmed)::BIGINT AS confirmed, sum(new_cases)::BIGINT AS new_cases,
       sum(deaths)::BIGINT AS deaths, sum(new_deaths)::BIGINT AS new_deaths,
       100 * sum(deaths) / nullif(sum(confirmed), 0) AS fatality_percent
FROM rises GROUP BY day
