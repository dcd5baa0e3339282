WITH days AS (
    SELECT country, state, latitude, longitude, day, max(confirmed)::HUGEINT AS cases, max(deaths)::HUGEINT AS deaths
    FROM stats WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), increases AS (
    SELECT country, state, latitude, longitude, a.day,
           CASE WHEN a.cases < b.cases THEN 0 ELSE a.cases - b.cases END AS x,
           CASE WHEN a.deaths < b.deaths THEN 0 ELSE a.deaths - b.deaths END AS y
    FROM days a JOIN days b USING (country, state, latitude, longitude) WHERE b.day = a.day - 1
)
SELECT country, (b.day - a.day)::INT AS lag_days, count(*) AS pairs, sum(a.x * b.y) / nullif(sum(a.x * a.x), 0) AS deaths_per_case
FROM increases a JOIN increases b USING (country, state, latitude, longitude)
WHERE b.day - a.day IN (0, 7, 14) AND a.x IS NOT NULL AND b.y IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 10
