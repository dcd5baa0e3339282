WITH terms AS (
    SELECT country, week_start, 'word' AS kind, unnest(words) AS term FROM counted
    UNION ALL SELECT country, week_start, 'hashtag', unnest(tags) FROM counted
)
SELECT country, week_start, kind,
       (row_number() OVER (PARTITION BY country, week_start, kind ORDER BY occurrences DESC, term))::INT AS rank_no,
       term, occurrences
FROM (SELECT *, count(*) AS occurrences FROM terms WHERE country <> '' GROUP BY ALL) QUALIFY rank_no <= 10
