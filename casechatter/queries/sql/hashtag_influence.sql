WITH RECURSIVE arcs AS (
    SELECT a, b, together / sum(together) OVER (PARTITION BY a) AS share
    FROM (SELECT unnest([hashtag_a, hashtag_b]) AS a, unnest([hashtag_b, hashtag_a]) AS b, together FROM tag_pairs)
), vertices AS (
    SELECT a AS hashtag, count(*) AS neighbours, count(*) OVER () AS n FROM arcs GROUP BY a
), scores AS (
    SELECT hashtag, n, 1 / n AS score, 0 AS step FROM vertices
    UNION ALL
    SELECT b, n, 0.15::DOUBLE / n + 0.85 * sum(score * share), step + 1
    FROM scores JOIN arcs ON a = hashtag WHERE step < 20 GROUP BY b, n, step
)
SELECT hashtag, neighbours, score FROM scores JOIN vertices USING (hashtag) WHERE step = 20
