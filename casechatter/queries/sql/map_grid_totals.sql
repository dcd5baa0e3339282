SELECT day, cell_degrees, (floor(latitude::DOUBLE / cell_degrees) * cell_degrees)::INT AS south,
       (floor(longitude::DOUBLE / cell_degrees) * cell_degrees)::INT AS west, count(*) AS row_count,
       sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths
FROM (SELECT *, unnest([1, 4, 16]) AS cell_degrees FROM stats
      WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0))
GROUP BY ALL
