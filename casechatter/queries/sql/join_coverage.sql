SELECT coalesce(c.country, t.country) AS country,
       count(*) FILTER (c.day IS NOT NULL AND t.day IS NOT NULL) AS days_both,
       count(*) FILTER (t.day IS NULL) AS days_cases_only, count(*) FILTER (c.day IS NULL) AS days_tweets_only,
       coalesce(sum(tweets) FILTER (c.day IS NULL), 0)::BIGINT AS tweets_lost
FROM totals c FULL JOIN daily_tweets t ON c.country = nullif(t.country, '') AND c.day = t.day GROUP BY 1
