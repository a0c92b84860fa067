-- Current love/hate rows of existing users with the UTC day of the change.
WITH r AS (SELECT DISTINCT * FROM feedback_log),
cur AS (SELECT a.* FROM r a WHERE a.score <> 0 AND NOT EXISTS (
  SELECT 1 FROM r b WHERE b.user_id = a.user_id
    AND (b.created > a.created OR (b.created = a.created AND b.score < a.score))
    AND ((a.recording_msid IS NOT NULL AND b.recording_msid = a.recording_msid)
         OR (a.recording_mbid IS NOT NULL AND b.recording_mbid = a.recording_mbid))))
SELECT u.user_name, c.recording_msid, c.recording_mbid, c.score, c.created, CAST(c.created AS DATE) AS day
FROM cur c JOIN users u USING (user_id)
