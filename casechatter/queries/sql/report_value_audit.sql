SELECT report_date AS day, field, count(*) AS cells, count(*) FILTER (v IS NULL) AS empty_cells,
       count(*) FILTER (NOT regexp_full_match(v, ' *[+-]?[0-9]+(\.[0-9]+)? *') OR CASE
           WHEN field IN ('confirmed', 'deaths', 'recovered', 'active')
           THEN trunc(try_cast(v AS DOUBLE)) NOT BETWEEN -2147483648 AND 2147483647
           ELSE abs(try_cast(v AS DOUBLE)) > 3.4028235e38 END) AS unreadable_cells
FROM (SELECT report_date, layout,
             unnest(['confirmed', 'deaths', 'recovered', 'latitude', 'longitude', 'active', 'incidence_rate', 'case_fatality_ratio']) AS field,
             unnest([confirmed, deaths, recovered, latitude, longitude, active, incidence_rate, case_fatality_ratio]) AS v,
             unnest([1, 1, 1, 2, 2, 3, 4, 4]) AS first_layout
      FROM issue_cells WHERE issue_no = 0)
WHERE layout >= first_layout GROUP BY report_date, field
