WITH records AS (
    SELECT * FROM feed_records WHERE folder_date = DATE '2021-01-07' AND NOT contains(hashtags, 'None')
), terms AS (
    SELECT country, 'word' AS kind, unnest(string_split(lower(tweet), ' ')) AS term FROM records
    UNION ALL
    SELECT country, 'hashtag', unnest(string_split(regexp_replace(lower(hashtags), '^\[|\]$|\x27', '', 'g'), ', ')) FROM records
), lists AS (
    SELECT country, (list(term ORDER BY n DESC, term) FILTER (kind = 'word'))[:10] AS top_words,
           (list(term ORDER BY n DESC, term) FILTER (kind = 'hashtag'))[:10] AS top_hashtags
    FROM (SELECT *, count(*) AS n FROM terms WHERE term <> '' GROUP BY ALL) GROUP BY country
), summary AS (
    SELECT country, tweets, coalesce(top_words, []) AS top_words, coalesce(top_hashtags, []) AS top_hashtags
    FROM feed_counts LEFT JOIN lists USING (country) WHERE day = DATE '2021-01-07'
)
SELECT country, DATE '2021-01-07' AS day, confirmed, deaths, recovered, tweets, top_words, top_hashtags
FROM (SELECT * FROM report_totals WHERE day = DATE '2021-01-07') FULL JOIN summary USING (country)
