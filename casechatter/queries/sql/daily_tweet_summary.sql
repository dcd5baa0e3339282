WITH terms AS (
    SELECT country, day, 'word' AS kind, unnest(words) AS term FROM counted
    UNION ALL SELECT country, day, 'hashtag', unnest(tags) FROM counted
), lists AS (
    SELECT country, day, (list(term ORDER BY n DESC, term) FILTER (kind = 'word'))[:10] AS top_words,
           (list(term ORDER BY n DESC, term) FILTER (kind = 'hashtag'))[:10] AS top_hashtags
    FROM (SELECT *, count(*) AS n FROM terms GROUP BY ALL) GROUP BY country, day
)
SELECT country, day::VARCHAR AS day, tweets::INT AS tweets, coalesce(top_words, []) AS top_words,
       coalesce(top_hashtags, []) AS top_hashtags
FROM daily_tweets LEFT JOIN lists USING (country, day)
