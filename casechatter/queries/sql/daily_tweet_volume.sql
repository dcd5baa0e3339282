SELECT country, day, count(*) AS delivered, count(*) FILTER (hashtags IS NULL) AS unreadable,
       count(*) FILTER (contains(hashtags, 'None')) AS filtered, count(*) FILTER (NOT contains(hashtags, 'None')) AS kept,
       count(DISTINCT tweet_id) FILTER (NOT contains(hashtags, 'None'))
           + count(*) FILTER (NOT contains(hashtags, 'None') AND tweet_id IS NULL) AS distinct_kept
FROM all_tweets GROUP BY country, day
