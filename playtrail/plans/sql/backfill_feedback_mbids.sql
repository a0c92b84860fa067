-- Feedback rows with a missing catalog id filled from the automatic mapping.
SELECT f.user_id, f.recording_msid, coalesce(f.recording_mbid, m.recording_mbid) AS recording_mbid, f.score, f.created
FROM feedback_log f LEFT JOIN (SELECT recording_msid, recording_mbid FROM auto_mapping WHERE recording_mbid IS NOT NULL) m
  ON m.recording_msid = f.recording_msid
