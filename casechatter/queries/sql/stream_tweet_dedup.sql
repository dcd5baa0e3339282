SELECT tweet_id, day, tweet_time, tweet, country, followers, hashtags, count(*) OVER (PARTITION BY tweet_id) AS deliveries
FROM all_tweets WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tweet_id
    ORDER BY day, followers NULLS LAST, tweet_time NULLS LAST, tweet NULLS LAST, country NULLS LAST, hashtags NULLS LAST
) = 1
