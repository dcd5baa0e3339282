SELECT country, state, latitude, longitude, day, confirmed, deaths, recovered,
       confirmed::BIGINT - deaths - recovered AS active, (DATE '2021-01-05' - day)::INT AS days_behind
FROM stats WHERE day <= DATE '2021-01-05' AND latitude IS NOT NULL AND longitude IS NOT NULL AND confirmed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY country, state, latitude, longitude ORDER BY day DESC, confirmed DESC, deaths DESC NULLS LAST, recovered DESC NULLS LAST
) = 1
