-- Latest play per user and mapped recording.
SELECT user_id, recording_mbid, max(listened_at) AS latest_listened_at FROM listens
WHERE recording_mbid IS NOT NULL AND recording_mbid <> '' GROUP BY 1, 2
