SELECT country, hashtag, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count, min(rank_no) AS best_rank
FROM (SELECT *, day - (row_number() OVER (PARTITION BY country, hashtag ORDER BY day))::INT AS streak FROM daily_lists)
GROUP BY country, hashtag, streak HAVING count(*) >= 2
