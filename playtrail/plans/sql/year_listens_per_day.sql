-- Every day of 2024 for every user active in it, zero-filled.
WITH l AS (SELECT * FROM listens WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01'),
u AS (SELECT DISTINCT user_id FROM l),
d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT user_id, CAST(listened_at AS DATE) AS day, count(*) AS n FROM l GROUP BY 1, 2)
SELECT u.user_id, d.day, coalesce(c.n, 0) AS listen_count FROM u CROSS JOIN d LEFT JOIN c ON c.user_id = u.user_id AND c.day = d.day
