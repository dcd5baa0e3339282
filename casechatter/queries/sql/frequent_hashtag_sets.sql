WITH RECURSIVE baskets AS (
    SELECT list_distinct(tags) AS tags FROM counted WHERE len(tags) > 0
), subsets AS (
    SELECT tags, [unnest(tags)] AS chosen FROM baskets
    UNION ALL
    SELECT tags, list_append(chosen, tag)
    FROM (SELECT *, unnest(tags) AS tag FROM subsets WHERE len(chosen) < 4) WHERE tag > chosen[-1]
)
SELECT array_to_string(chosen, ', ') AS hashtags, len(chosen)::INT AS set_size, count(*) AS tweets,
       count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets WHERE len(chosen) > 1 GROUP BY chosen
HAVING count(*) >= 3 AND 10000 * count(*) >= (SELECT count(*) FROM baskets)
