-- Seconds played per user in 2024; unknown lengths count 180 s.
SELECT l.user_id, sum(coalesce(r.length / 1000.0, 180.0)) AS listening_time
FROM listens l LEFT JOIN recordings r ON r.recording_mbid = NULLIF(l.recording_mbid, '')
WHERE l.listened_at >= TIMESTAMP '2024-01-01' AND l.listened_at < TIMESTAMP '2025-01-01' GROUP BY 1
