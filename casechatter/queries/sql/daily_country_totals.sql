SELECT country, sum(confirmed)::BIGINT AS confirmed, sum(deaths)::BIGINT AS deaths,
       sum(recovered)::BIGINT AS recovered, month, day
FROM report_rows GROUP BY ALL
