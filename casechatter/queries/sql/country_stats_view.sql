SELECT day::VARCHAR AS date, country, confirmed, new_cases, deaths, new_deaths, recovered, new_recovered,
       confirmed - recovered - deaths AS active,
       coalesce(try_cast((deaths / nullif(confirmed, 0) * 100)::VARCHAR AS DECIMAL(5, 2)), 0)::DECIMAL(5, 2) AS case_fatality_ratio
FROM rises
