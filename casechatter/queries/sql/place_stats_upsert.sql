SELECT country, state, latitude, longitude, day, updated_at, confirmed, deaths, recovered, count(*) OVER place_day AS versions
FROM update_times WHERE latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW place_day AS (PARTITION BY country, state, latitude, longitude, day)
QUALIFY row_number() OVER (
    place_day ORDER BY updated_at DESC NULLS LAST, confirmed DESC NULLS LAST, deaths DESC NULLS LAST, recovered DESC NULLS LAST
) = 1
