-- Plays per user and mapped recording in 2024.
SELECT user_id, recording_mbid, count(*) AS listen_count FROM listens
WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01'
  AND recording_mbid IS NOT NULL AND recording_mbid <> '' GROUP BY 1, 2
