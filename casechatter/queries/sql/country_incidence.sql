SELECT *, 100000 * confirmed / population AS incidence
FROM (SELECT country, day, count(*) AS usable_rows, sum(confirmed)::BIGINT AS confirmed,
             sum(confirmed::DOUBLE * 100000 / incidence_rate::DOUBLE) AS population
      FROM stats WHERE confirmed > 0 AND incidence_rate > 0 AND isfinite(incidence_rate) GROUP BY country, day)
