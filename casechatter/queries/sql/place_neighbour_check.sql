WITH places AS (
    SELECT *, row_number() OVER () AS place, country IN (SELECT alpha_2 FROM countries) AS is_coded,
           radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM (SELECT DISTINCT country, state, latitude, longitude FROM place_stats
          WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) ORDER BY ALL)
), distances AS (
    SELECT a.place, b.country,
           sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2 AS haversine,
           2 * 6371 * asin(sqrt(least(haversine, 1))) AS exact, if(exact < 1e-6, 0, exact) AS km
    FROM places a JOIN places b ON b.is_coded AND a.place <> b.place
), nearest AS (
    SELECT place, min(country) AS nearest_country, min(km) AS distance_km
    FROM (FROM distances QUALIFY km <= min(km) OVER (PARTITION BY place) + 1e-6) GROUP BY place
)
SELECT country, state, latitude, longitude, nearest_country, distance_km,
       CASE WHEN nearest_country IS NULL THEN 'alone' WHEN NOT is_coded THEN 'uncoded'
            WHEN nearest_country = country THEN 'agrees' ELSE 'differs' END AS verdict
FROM places LEFT JOIN nearest USING (place)
