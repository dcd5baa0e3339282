WITH grouped AS (
    SELECT *, max(CASE WHEN regexp_matches(line_text, '^[0-9]+;\x27') THEN line_no END)
                  OVER (PARTITION BY file_path ORDER BY line_no) AS first_line
    FROM feed_lines WHERE folder_date IS NOT NULL
), prefixes AS (
    SELECT file_path, first_line, string_agg(line_text, ' ') OVER w AS joined_text, count(*) OVER w AS line_count
    FROM grouped WHERE first_line IS NOT NULL WINDOW w AS (PARTITION BY file_path, first_line ORDER BY line_no)
), shortest AS (
    SELECT *, regexp_extract(joined_text, '^(.*?);\x27(.*?)\x27;(.*?);(.*?);(.*?);\[(.*?)\]$', ['t', 'x', 'c', 'f', 'i', 'h']) AS r
    FROM prefixes WHERE regexp_full_match(joined_text, '(.*?);\x27(.*?)\x27;(.*?);(.*?);(.*?);\[(.*?)\]')
    QUALIFY line_count = min(line_count) OVER (PARTITION BY file_path, first_line)
)
SELECT file_path, first_line AS line_no, line_count::INT AS line_count,
       CASE WHEN regexp_full_match(r.t, '[+-]?[0-9]+') THEN try_cast(r.t AS BIGINT) END AS tweet_time,
       r.x AS tweet, r.c AS country,
       CASE WHEN regexp_full_match(r.f, '[+-]?[0-9]+') THEN try_cast(r.f AS INT) END AS followers,
       CASE WHEN regexp_full_match(r.i, '[+-]?[0-9]+') THEN try_cast(r.i AS BIGINT) END AS tweet_id,
       r.h AS hashtags
FROM shortest WHERE line_count > 1
