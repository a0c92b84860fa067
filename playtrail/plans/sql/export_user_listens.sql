-- Every user's own listens numbered newest first.
SELECT l.*, u.user_name,
       CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY l.listened_at DESC, l.recording_msid, l.created, l.artist_name NULLS FIRST, l.release_name NULLS FIRST, l.release_mbid NULLS FIRST, l.recording_name NULLS FIRST, l.recording_mbid NULLS FIRST, l.artist_credit_id NULLS FIRST, l.artist_credit_mbids NULLS FIRST) AS INTEGER) AS pos
FROM listens l JOIN users u USING (user_id)
