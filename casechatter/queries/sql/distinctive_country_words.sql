WITH counts AS (
    SELECT country, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS country_count
    FROM (SELECT country, unnest(words) AS word FROM counted WHERE length(country) = 2) GROUP BY country, word
), scored AS (
    SELECT *, occurrences * ln((SELECT count(DISTINCT country) FROM counts) / country_count) AS score FROM counts
)
SELECT country, (row_number() OVER (PARTITION BY country ORDER BY round(score, 9) DESC, word))::INT AS rank_no,
       word, occurrences, country_count, score
FROM scored WHERE score > 0 QUALIFY rank_no <= 10
