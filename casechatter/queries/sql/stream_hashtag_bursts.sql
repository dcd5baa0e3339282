WITH gaps AS (
    SELECT hashtag, tweet_time, tweet_time - lag(tweet_time) OVER (PARTITION BY hashtag ORDER BY tweet_time) AS gap
    FROM tag_uses WHERE tweet_time IS NOT NULL
)
SELECT hashtag, min(tweet_time) AS first_time, max(tweet_time) AS last_time, count(*) AS tweets
FROM (SELECT *, count(*) FILTER (gap > 21600) OVER (PARTITION BY hashtag ORDER BY tweet_time) AS burst FROM gaps)
GROUP BY hashtag, burst HAVING count(*) >= 3
