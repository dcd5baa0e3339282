WITH x AS (
    SELECT a.country, a.day, greatest(a.confirmed - b.confirmed, 0) AS x, unnest(range(8))::INT AS lag_days
    FROM totals a JOIN totals b ON a.country = b.country AND b.day = a.day - 1
    WHERE a.confirmed IS NOT NULL AND b.confirmed IS NOT NULL
      AND a.country IN (SELECT country FROM daily_tweets WHERE country <> '')
), paired AS (
    SELECT x.country, lag_days, x, coalesce(tweets, 0) AS y
    FROM x LEFT JOIN daily_tweets t ON t.country = x.country AND t.day = x.day + lag_days
    WHERE x.day + lag_days BETWEEN (SELECT min(day) FROM all_tweets) AND (SELECT max(day) FROM all_tweets)
)
SELECT country, lag_days, count(*) AS pairs,
       CASE WHEN min(x) = max(x) OR min(y) = max(y) THEN NULL WHEN abs(corr(x, y)) < 1e-9 THEN 0 ELSE corr(x, y) END AS correlation
FROM paired GROUP BY country, lag_days HAVING count(*) >= 3
