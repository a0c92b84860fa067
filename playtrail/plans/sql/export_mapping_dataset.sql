-- Matched text ids whose catalog id exists, with catalog names.
SELECT m.recording_msid, m.recording_mbid, m.match_type, r.recording_name, r.artist_credit_name, r.artist_mbids
FROM auto_mapping m JOIN recordings r USING (recording_mbid)
