-- Per user: the 25 newest listens before 2025 (page a) and the 25 oldest after 2024-01-01 (page b).
WITH u AS (
  SELECT listened_at, user_id, recording_msid, arg_min(recording_name, created) AS recording_name
  FROM listens GROUP BY 1, 2, 3
),
a AS (SELECT 'a' AS page, * FROM (
        SELECT u.*, row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, recording_msid) AS p
        FROM u JOIN users USING (user_id) WHERE listened_at < TIMESTAMP '2025-01-01') WHERE p <= 25),
b AS (SELECT 'b' AS page, * FROM (
        SELECT u.*, row_number() OVER (PARTITION BY user_id ORDER BY listened_at ASC, recording_msid DESC) AS p
        FROM u JOIN users USING (user_id) WHERE listened_at > TIMESTAMP '2024-01-01') WHERE p <= 25),
ab AS (SELECT * FROM a UNION ALL SELECT * FROM b)
SELECT page, user_id,
       CAST(row_number() OVER (PARTITION BY page, user_id ORDER BY listened_at DESC, recording_msid) AS INTEGER) AS pos,
       listened_at, recording_msid, recording_name
FROM ab
