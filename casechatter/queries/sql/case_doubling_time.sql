SELECT country, state, latitude, longitude, points, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS growth_rate,
       CASE WHEN growth_rate > 0 THEN ln(2) / growth_rate END AS doubling_days
FROM (SELECT country, state, latitude, longitude, count(*)::INT AS points,
             regr_slope(ln(greatest(confirmed, 1)), day - DATE '2021-01-06') AS slope
      FROM place_counts WHERE confirmed > 0 AND day BETWEEN DATE '2021-01-06' AND DATE '2021-01-19' GROUP BY ALL)
WHERE points >= 5
