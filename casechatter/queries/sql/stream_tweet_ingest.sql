SELECT * EXCLUDE (folder_date), strftime(folder_date, '%Y') AS year, strftime(folder_date, '%m') AS month,
       strftime(folder_date, '%d') AS day
FROM feed_records
