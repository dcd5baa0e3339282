SELECT * FROM ranked_countries
