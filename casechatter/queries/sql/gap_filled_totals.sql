WITH spans AS (
    SELECT *, lead(day, 1, (SELECT max(day) + 1 FROM stats)) OVER (PARTITION BY country, state, latitude, longitude ORDER BY day) AS next_day
    FROM place_counts
)
SELECT country, day + age::INT AS day, sum(confirmed)::BIGINT AS confirmed, count(*) AS places,
       count(*) FILTER (age > 0) AS carried_places
FROM (SELECT *, unnest(range(next_day - day)) AS age FROM spans) GROUP BY 1, 2
