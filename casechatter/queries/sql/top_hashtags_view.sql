SELECT country, day::VARCHAR AS date, hashtag, rank_no FROM daily_lists
