SELECT c.country, d.day,
       (SELECT max(t.day) FROM totals t WHERE t.country = c.country AND t.day < d.day) AS last_reported,
       (SELECT min(t.day) FROM totals t WHERE t.country = c.country AND t.day > d.day) AS next_reported
FROM (SELECT DISTINCT country FROM totals) c, (SELECT DATE '2020-11-25' + range::INT AS day FROM range(56)) d
WHERE NOT EXISTS (SELECT 1 FROM totals t WHERE t.country = c.country AND t.day = d.day)
