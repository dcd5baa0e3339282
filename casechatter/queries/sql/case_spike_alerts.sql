WITH increases AS (
    SELECT country, state, latitude, longitude, a.day, a.confirmed::BIGINT - b.confirmed AS increase
    FROM place_counts a JOIN place_counts b USING (country, state, latitude, longitude) WHERE b.day = a.day - 1
)
SELECT country, state, latitude, longitude, a.day, a.increase, median(b.increase)::DOUBLE AS baseline
FROM increases a JOIN increases b USING (country, state, latitude, longitude)
WHERE b.day BETWEEN a.day - 14 AND a.day - 1 AND a.increase >= 50
GROUP BY ALL HAVING count(*) >= 7 AND a.increase > 5 * median(b.increase)
