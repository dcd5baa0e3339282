SELECT country, rule, count(*) AS violations, min(day) AS first_day, max(day) AS last_day
FROM (SELECT country, day, unnest([
          CASE WHEN confirmed < 0 OR deaths < 0 OR recovered < 0 THEN 'negative_count' END,
          CASE WHEN coalesce(deaths::BIGINT, 0) + coalesce(recovered, 0) > confirmed THEN 'outcomes_exceed_cases' END,
          CASE WHEN active <> confirmed::BIGINT - deaths - recovered THEN 'active_mismatch' END,
          CASE WHEN confirmed > 0 AND abs(case_fatality_ratio::DOUBLE - 100 * deaths::DOUBLE / confirmed) > 0.01
               THEN 'ratio_mismatch' END,
          CASE WHEN (latitude IS NULL) <> (longitude IS NULL) OR (latitude = 0 AND longitude = 0)
                 OR abs(latitude) > 90 OR abs(longitude) > 180 THEN 'bad_position' END
      ]) AS rule FROM stats)
WHERE rule IS NOT NULL GROUP BY country, rule
