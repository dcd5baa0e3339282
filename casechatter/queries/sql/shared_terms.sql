-- The named subqueries that the other files of this folder build on, in DuckDB's dialect.
stats AS (
    SELECT *, (report_month || '-' || report_day)::DATE AS day FROM place_stats
),
totals AS (
    SELECT country, day, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
           sum(recovered)::BIGINT AS recovered
    FROM stats GROUP BY ALL
),
rises AS (
    SELECT *,
           CASE WHEN confirmed > lag(confirmed) OVER w THEN confirmed - lag(confirmed) OVER w ELSE 0 END AS new_cases,
           CASE WHEN deaths > lag(deaths) OVER w THEN deaths - lag(deaths) OVER w ELSE 0 END AS new_deaths,
           CASE WHEN recovered > lag(recovered) OVER w THEN recovered - lag(recovered) OVER w ELSE 0 END AS new_recovered
    FROM totals WINDOW w AS (PARTITION BY country ORDER BY day)
),
place_counts AS (
    SELECT country, state, latitude, longitude, day, max(confirmed) AS confirmed
    FROM stats WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND confirmed IS NOT NULL GROUP BY ALL
),
update_times AS (
    SELECT *,
           CASE WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN try_strptime(replace(last_update, 'T', ' '), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(last_update, '\d\d?/\d\d?/(\d\d|\d{4}) \d\d?:\d\d')
                THEN try_strptime(regexp_replace(last_update, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
           END AS updated_at
    FROM stats
),
all_tweets AS (
    SELECT *, (folder_year || '-' || folder_month || '-' || folder_day)::DATE AS day,
           day - ((isodow(day) + 4) % 7)::INT AS week_start
    FROM tweets
),
counted AS (
    SELECT *,
           list_filter(string_split(lower(tweet), ' '), lambda w: w <> '') AS words,
           list_filter(string_split(regexp_replace(lower(hashtags), '^\[|\]$|\x27', '', 'g'), ', '), lambda t: t <> '') AS tags
    FROM all_tweets WHERE NOT contains(hashtags, 'None')
),
tag_uses AS (
    SELECT *, unnest(list_distinct(tags)) AS hashtag FROM counted
),
tag_pairs AS (
    SELECT hashtag_a, hashtag_b, count(*) AS together
    FROM (SELECT hashtag AS hashtag_a, unnest(list_distinct(tags)) AS hashtag_b FROM tag_uses)
    WHERE hashtag_a < hashtag_b GROUP BY ALL
),
close_pairs AS (
    SELECT p.*, a.n AS tweets_a, b.n AS tweets_b, together / (a.n + b.n - together) AS jaccard
    FROM tag_pairs p
    JOIN (SELECT hashtag, count(*) AS n FROM tag_uses GROUP BY ALL) a ON a.hashtag = hashtag_a
    JOIN (SELECT hashtag, count(*) AS n FROM tag_uses GROUP BY ALL) b ON b.hashtag = hashtag_b
    WHERE together >= 2
),
daily_lists AS (
    SELECT *, (row_number() OVER (PARTITION BY country, day ORDER BY occurrences DESC, hashtag))::INT AS rank_no
    FROM (SELECT country, day, hashtag, count(*) AS occurrences
          FROM (SELECT country, day, unnest(tags) AS hashtag FROM counted WHERE length(country) = 2) GROUP BY ALL)
    QUALIFY rank_no <= 10
),
daily_tweets AS (
    SELECT country, day, count(*) AS tweets FROM counted WHERE country IS NOT NULL GROUP BY ALL
),
joined AS (
    SELECT country, day, tweets::INT AS tweets, confirmed, deaths, recovered
    FROM totals JOIN daily_tweets USING (country, day) WHERE country <> ''
),
ranked_countries AS (
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY confirmed DESC NULLS LAST, tweets DESC, country))::INT AS rank_no,
           country, confirmed, deaths, tweets
    FROM joined QUALIFY rank_no <= 10
),
feed_lines AS (
    SELECT *, try_cast(replace(regexp_extract(file_path, '^feed/(\d{4}/\d\d/\d\d)/', 1), '/', '-') AS DATE) AS folder_date,
           regexp_full_match(line_text, '(.*?);''(.*?)'';(.*?);(.*?);(.*?);\[(.*?)\]') AS matches
    FROM tweet_lines
),
feed_records AS (
    SELECT file_path, line_no, folder_date,
           CASE WHEN regexp_full_match(r.t, '[+-]?[0-9]+') THEN try_cast(r.t AS BIGINT) END AS tweet_time,
           r.x AS tweet, r.c AS country,
           CASE WHEN regexp_full_match(r.f, '[+-]?[0-9]+') THEN try_cast(r.f AS INT) END AS followers,
           CASE WHEN regexp_full_match(r.i, '[+-]?[0-9]+') THEN try_cast(r.i AS BIGINT) END AS tweet_id,
           r.h AS hashtags
    FROM (SELECT *, regexp_extract(line_text, '^(.*?);''(.*?)'';(.*?);(.*?);(.*?);\[(.*?)\]$', ['t', 'x', 'c', 'f', 'i', 'h']) AS r
          FROM feed_lines WHERE matches AND folder_date IS NOT NULL)
),
feed_counts AS (
    SELECT country, folder_date AS day, count(*)::INT AS tweets
    FROM feed_records WHERE NOT contains(hashtags, 'None') GROUP BY ALL
),
issue_lines AS (
    SELECT file_path, 0 AS issue_no, line_no, line_text FROM report_lines
    UNION ALL SELECT file_path, issue_no, line_no, line_text FROM report_reissues
),
issues AS (
    SELECT file_path, issue_no,
           try_strptime(regexp_extract(file_path, '(^|/)(\d\d-\d\d-\d{4})\.csv$', 2), '%m-%d-%Y')::DATE AS report_date,
           regexp_replace(max(line_text) FILTER (line_no = 1), '^\x{FEFF}', '') AS header,
           list_position([
               'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered',
               'Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude',
               'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key',
               'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio',
               'FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio'
           ], header) AS layout,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM issue_lines GROUP BY file_path, issue_no
),
issue_cells AS (
    SELECT file_path, issue_no, report_date, layout,
           CASE WHEN layout > 2 THEN [f[1], f[2], f[12]] END AS district,
           CASE WHEN layout > 2 THEN f[3] ELSE f[1] END AS state,
           CASE WHEN layout > 2 THEN f[4] ELSE f[2] END AS country,
           CASE WHEN layout > 2 THEN f[5] ELSE f[3] END AS last_update,
           CASE WHEN layout > 2 THEN f[6] WHEN layout = 2 THEN f[7] END AS latitude,
           CASE WHEN layout > 2 THEN f[7] WHEN layout = 2 THEN f[8] END AS longitude,
           CASE WHEN layout > 2 THEN f[8] ELSE f[4] END AS confirmed,
           CASE WHEN layout > 2 THEN f[9] ELSE f[5] END AS deaths,
           CASE WHEN layout > 2 THEN f[10] ELSE f[6] END AS recovered,
           CASE WHEN layout > 2 THEN f[11] END AS active,
           CASE WHEN layout > 3 THEN f[13] END AS incidence_rate,
           CASE WHEN layout > 3 THEN f[14] END AS case_fatality_ratio
    FROM (SELECT *, list_transform(
                     regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                     lambda v: nullif(CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '""', '"') ELSE v END, '')) AS f
          FROM issue_lines JOIN issues USING (file_path, issue_no)
          WHERE line_no > 1 AND line_text <> '' AND report_date IS NOT NULL AND layout IS NOT NULL)
),
resolved_names AS (
    SELECT name, country_code AS override, min(alpha_2) AS standard, coalesce(override, standard, name) AS code
    FROM (SELECT DISTINCT country AS name FROM issue_cells WHERE country IS NOT NULL)
    LEFT JOIN country_overrides ON report_name = name
    LEFT JOIN (SELECT alpha_2, unnest([alpha_2, alpha_3, country_name, official_name, common_name]) AS spelling FROM countries)
           ON lower(strip_accents(trim(spelling, ' '))) = lower(strip_accents(trim(name, ' ')))
    GROUP BY name, country_code
),
issue_rows AS (
    SELECT file_path, issue_no, report_date, state, code AS country, last_update,
           CASE WHEN regexp_full_match(COLUMNS('itude|_rat'), ' *[+-]?[0-9]+(\.[0-9]+)? *')
                 AND isfinite(try_cast(COLUMNS('itude|_rat') AS FLOAT)) THEN try_cast(COLUMNS('itude|_rat') AS FLOAT) END,
           try_cast(regexp_extract(COLUMNS('confirmed|deaths|recovered|active'), '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT)
    FROM (SELECT DISTINCT file_path, issue_no, report_date, list_transform(district, lambda v: coalesce(v, 'null')) AS district,
                 coalesce(COLUMNS('^(state|code|last_update|.*itude|confirmed|deaths|recovered|active|.*_rat.*)$'), 'null')
          FROM issue_cells LEFT JOIN resolved_names ON name = country)
),
report_rows AS (
    SELECT *, strftime(report_date, '%Y-%m') AS month, strftime(report_date, '%d') AS day FROM issue_rows WHERE issue_no = 0
),
report_totals AS (
    SELECT country, report_date AS day, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
           sum(recovered)::BIGINT AS recovered, count(DISTINCT file_path) AS file_count
    FROM report_rows GROUP BY country, report_date
)
