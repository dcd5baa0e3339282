SELECT hashtag, list(country ORDER BY arrival, country)[1] AS origin, min(arrival) AS first_time, count(*) AS country_count,
       list(arrival ORDER BY arrival)[5] - min(arrival) AS seconds_to_fifth
FROM (SELECT hashtag, country, min(tweet_time) AS arrival
      FROM tag_uses WHERE length(country) = 2 AND tweet_time IS NOT NULL GROUP BY ALL)
GROUP BY hashtag HAVING count(*) >= 5
