-- Current love/hate rows: no later change of the same user names the same text id or catalog id.
WITH r AS (SELECT DISTINCT * FROM feedback_log)
SELECT a.user_id, a.recording_msid, a.recording_mbid, a.score, a.created FROM r a
WHERE a.score <> 0 AND NOT EXISTS (
  SELECT 1 FROM r b
  WHERE b.user_id = a.user_id
    AND (b.created > a.created OR (b.created = a.created AND b.score < a.score))
    AND ((a.recording_msid IS NOT NULL AND b.recording_msid = a.recording_msid)
         OR (a.recording_mbid IS NOT NULL AND b.recording_mbid = a.recording_mbid)))
