-- Each user's weekday with most listens in 2024, earliest weekday from Monday on ties.
WITH d AS (SELECT user_id, dayname(listened_at) AS day, isodow(listened_at) AS o, count(*) AS listen_count
           FROM listens WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01' GROUP BY 1, 2, 3)
SELECT user_id, day, listen_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, o) AS r FROM d) WHERE r = 1
