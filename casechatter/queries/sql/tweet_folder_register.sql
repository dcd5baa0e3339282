SELECT strftime(folder_date, '%Y') AS year, strftime(folder_date, '%m') AS month, strftime(folder_date, '%d') AS day,
       strftime(folder_date, 'feed/%Y/%m/%d/') AS location, count(DISTINCT file_path) AS file_count, count(*) AS line_count
FROM feed_lines WHERE folder_date IS NOT NULL GROUP BY folder_date
