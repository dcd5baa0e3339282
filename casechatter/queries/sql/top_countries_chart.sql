SELECT metric, country,
       max(v) FILTER (day = DATE '2020-12-30') AS day_1, max(v) FILTER (day = DATE '2020-12-31') AS day_2,
       max(v) FILTER (day = DATE '2021-01-01') AS day_3, max(v) FILTER (day = DATE '2021-01-02') AS day_4,
       max(v) FILTER (day = DATE '2021-01-03') AS day_5, max(v) FILTER (day = DATE '2021-01-04') AS day_6,
       max(v) FILTER (day = DATE '2021-01-05') AS day_7
FROM (SELECT country, day, unnest(['confirmed', 'deaths', 'tweets']) AS metric, unnest([confirmed, deaths, tweets]) AS v
      FROM ranked_countries WHERE day BETWEEN DATE '2020-12-30' AND DATE '2021-01-05')
GROUP BY metric, country
