SELECT file_path, line_no,
       CASE WHEN l.folder_date IS NULL THEN 'stray_file' WHEN line_text = '' THEN 'empty' WHEN NOT matches THEN 'no_match'
            WHEN tweet_time IS NULL THEN 'bad_time' WHEN followers IS NULL THEN 'bad_followers'
            WHEN tweet_id IS NULL THEN 'bad_id' END AS reason,
       line_text
FROM feed_lines l LEFT JOIN feed_records USING (file_path, line_no) WHERE reason IS NOT NULL
