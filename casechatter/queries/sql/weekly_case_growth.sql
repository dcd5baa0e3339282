WITH weeks AS (
    SELECT country, day - ((isodow(day) + 4) % 7)::INT AS week_start, arg_max(confirmed, day) AS closing
    FROM totals WHERE confirmed IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT a.*, CASE WHEN a.closing < b.closing THEN 0 ELSE a.closing - b.closing END AS new_cases
    FROM weeks a LEFT JOIN weeks b ON a.country = b.country AND b.week_start = a.week_start - 7
)
SELECT a.*, a.new_cases / nullif(b.new_cases, 0) AS growth
FROM grown a LEFT JOIN grown b ON a.country = b.country AND b.week_start = a.week_start - 7
