SELECT *, lag(day) OVER w AS previous_day, confirmed::BIGINT - lag(confirmed) OVER w AS difference,
       CASE WHEN difference > 0 THEN difference ELSE 0 END AS new_cases
FROM place_counts WINDOW w AS (PARTITION BY country, state, latitude, longitude ORDER BY day)
