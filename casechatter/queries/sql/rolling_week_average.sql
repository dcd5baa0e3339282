SELECT a.country, a.day, count(*)::INT AS days_reported, sum(b.new_cases) / 7 AS avg_new_cases,
       sum(b.new_deaths) / 7 AS avg_new_deaths
FROM rises a JOIN rises b ON a.country = b.country AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.country, a.day
