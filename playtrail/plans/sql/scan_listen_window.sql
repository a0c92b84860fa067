-- Listens of 2024 with the latest listen time of the whole table.
SELECT l.*, (SELECT max(listened_at) FROM listens) AS latest_listened_at
FROM listens l WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01'
