WITH weeks AS (
    SELECT c.country, c.day - 6 AS week_start, c.confirmed - b.confirmed > b.confirmed - a.confirmed AS rising
    FROM totals c JOIN totals b ON b.country = c.country AND b.day = c.day - 7
                  JOIN totals a ON a.country = c.country AND a.day = c.day - 14
    WHERE isodow(c.day) = 2
), classed AS (
    SELECT tags, rising FROM counted JOIN weeks USING (country, week_start) WHERE rising IS NOT NULL
)
SELECT hashtag, count(*) FILTER (rising) AS rising_tweets, count(*) FILTER (NOT rising) AS calm_tweets,
       avg(rising::INT) / (SELECT nullif(avg(rising::INT), 0) FROM classed) AS lift
FROM (SELECT rising, unnest(list_distinct(tags)) AS hashtag FROM classed) GROUP BY hashtag HAVING count(*) >= 5
