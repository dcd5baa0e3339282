SELECT country, '2021-01-05' AS date, latitude, longitude, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered,
       (sum(confirmed) - sum(deaths) - sum(recovered))::BIGINT AS active
FROM stats WHERE day = DATE '2021-01-05' AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY country, latitude, longitude
