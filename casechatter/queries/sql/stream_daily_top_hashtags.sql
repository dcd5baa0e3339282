SELECT country, day, rank_no, hashtag, occurrences FROM daily_lists
