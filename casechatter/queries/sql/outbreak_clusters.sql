WITH RECURSIVE hot AS (
    SELECT floor(2 * latitude::DOUBLE)::INT AS r, floor(2 * longitude::DOUBLE)::INT AS c,
           (sum(b.confirmed) - sum(a.confirmed))::BIGINT AS new_cases
    FROM place_counts a JOIN place_counts b USING (country, state, latitude, longitude)
    WHERE a.day = DATE '2021-01-12' AND b.day = DATE '2021-01-19'
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1, 2 HAVING new_cases > 0 AND 20 * new_cases >= sum(a.confirmed)
), reachable AS (
    SELECT r, c, r AS to_r, c AS to_c FROM hot
    UNION
    SELECT x.r, x.c, hot.r, hot.c
    FROM reachable x JOIN hot ON hot.r BETWEEN to_r - 1 AND to_r + 1 AND hot.c BETWEEN to_c - 1 AND to_c + 1
)
SELECT r AS cell_row, c AS cell_col, new_cases, min([to_r, to_c])[1] AS cluster_row, min([to_r, to_c])[2] AS cluster_col,
       count(*) AS cluster_cells
FROM reachable JOIN hot USING (r, c) GROUP BY r, c, new_cases
