SELECT country, tweet_time - (tweet_time % 3600 + 3600) % 3600 AS hour_start, count(*) AS tweets,
       sum(coalesce(followers, 0))::BIGINT AS followers
FROM counted WHERE tweet_time IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2
