WITH RECURSIVE links AS (
    SELECT unnest([hashtag_a, hashtag_b]) AS a, unnest([hashtag_b, hashtag_a]) AS b
    FROM close_pairs WHERE 10 * together >= tweets_a + tweets_b - together
), reachable AS (
    SELECT a, a AS b FROM links
    UNION SELECT reachable.a, links.b FROM reachable JOIN links ON links.a = reachable.b
)
SELECT a AS hashtag, min(b) AS community, count(DISTINCT b) AS community_size FROM reachable GROUP BY a
