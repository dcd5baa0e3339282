SELECT hashtag, count(*) AS tweets, sum(audience)::BIGINT AS reach, max(audience) AS largest_audience
FROM (SELECT hashtag, tweet_id, max(CASE WHEN followers > 0 THEN followers ELSE 0 END) AS audience
      FROM tag_uses WHERE tweet_id IS NOT NULL GROUP BY ALL)
GROUP BY hashtag
