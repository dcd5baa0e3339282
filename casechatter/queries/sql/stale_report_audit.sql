SELECT country, day, count(*) AS row_count, count(*) FILTER (updated_at IS NULL) AS unreadable_rows,
       count(*) FILTER (updated_at::DATE < day - 2) AS stale_rows,
       coalesce(sum(confirmed) FILTER (updated_at::DATE < day - 2), 0)::BIGINT AS stale_confirmed,
       max(updated_at) AS newest_update
FROM update_times GROUP BY country, day
