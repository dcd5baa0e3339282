WITH ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY country, state, latitude, longitude, day ORDER BY updated_at DESC NULLS LAST, confirmed DESC NULLS LAST
              ) AS age
    FROM update_times WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT country, day, count(*) FILTER (age = 1) AS places, count(*) FILTER (age > 1) AS surplus_rows,
       sum(confirmed)::BIGINT AS summed_confirmed, (sum(confirmed) FILTER (age = 1))::BIGINT AS current_confirmed
FROM ranked GROUP BY country, day HAVING surplus_rows > 0
