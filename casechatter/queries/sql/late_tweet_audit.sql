SELECT *, tweets / sum(tweets) OVER (PARTITION BY day) AS share
FROM (SELECT day, (day - DATE '1970-01-01') - (tweet_time - (tweet_time % 86400 + 86400) % 86400) // 86400 AS days_late,
             count(*) AS tweets
      FROM all_tweets GROUP BY ALL)
