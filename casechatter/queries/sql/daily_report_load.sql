SELECT state, country, last_update, latitude, longitude, confirmed, deaths, recovered, active,
       incidence_rate, case_fatality_ratio, month, day
FROM report_rows
