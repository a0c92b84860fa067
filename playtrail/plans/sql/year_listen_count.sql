-- Listens per user in 2024.
SELECT user_id, count(*) AS listen_count FROM listens
WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01' GROUP BY 1
