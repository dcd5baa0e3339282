WITH days AS (SELECT day, hashtag, count(*) AS tweets FROM tag_uses GROUP BY ALL),
scored AS (
    SELECT a.day, a.hashtag, a.tweets, coalesce(sum(b.tweets), 0)::BIGINT AS prior_tweets,
           7 * (a.tweets + 1) / (prior_tweets + 7) AS score
    FROM days a LEFT JOIN days b ON a.hashtag = b.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1
    GROUP BY a.day, a.hashtag, a.tweets
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY score DESC, tweets DESC, hashtag))::INT AS rank_no,
       hashtag, tweets, prior_tweets, score
FROM scored QUALIFY rank_no <= 10
