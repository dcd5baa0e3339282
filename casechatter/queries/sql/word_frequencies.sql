SELECT country, word, count(*) AS occurrences, count(DISTINCT row_id) AS tweets
FROM (SELECT country, row_id, unnest(words) AS word FROM (SELECT *, row_number() OVER () AS row_id FROM counted))
WHERE country IS NOT NULL GROUP BY ALL
