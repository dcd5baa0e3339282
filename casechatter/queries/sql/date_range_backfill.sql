SELECT day - ((isodow(day) + 4) % 7)::INT + 7 AS run_date, country, day, tweets, confirmed, deaths, recovered
FROM report_totals JOIN feed_counts USING (country, day)
WHERE country <> '' AND day BETWEEN DATE '2020-11-25' AND DATE '2021-01-19'
