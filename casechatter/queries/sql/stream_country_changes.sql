SELECT country, day, confirmed, new_cases, deaths, new_deaths FROM rises
