SELECT country, week_start, new_cases, coalesce(n, 0) AS tweets, 1000 * tweets / nullif(new_cases, 0) AS tweets_per_thousand
FROM (SELECT country, day - ((isodow(day) + 4) % 7)::INT AS week_start, sum(new_cases)::BIGINT AS new_cases FROM rises GROUP BY ALL)
LEFT JOIN (SELECT country, week_start, count(*) AS n FROM counted WHERE country <> '' GROUP BY ALL) USING (country, week_start)
