-- Love and hate counts per user (zero when none) and per catalog id, from current feedback.
WITH r AS (SELECT DISTINCT * FROM feedback_log),
cur AS (SELECT a.* FROM r a WHERE a.score <> 0 AND NOT EXISTS (
  SELECT 1 FROM r b WHERE b.user_id = a.user_id
    AND (b.created > a.created OR (b.created = a.created AND b.score < a.score))
    AND ((a.recording_msid IS NOT NULL AND b.recording_msid = a.recording_msid)
         OR (a.recording_mbid IS NOT NULL AND b.recording_mbid = a.recording_mbid)))),
everyone AS (SELECT user_id FROM users UNION SELECT user_id FROM cur)
SELECT 'user' AS kind, CAST(e.user_id AS VARCHAR) AS id,
       count(*) FILTER (WHERE c.score = 1) AS loved, count(*) FILTER (WHERE c.score = -1) AS hated
FROM everyone e LEFT JOIN cur c USING (user_id) GROUP BY e.user_id
UNION ALL
SELECT 'recording', recording_mbid, count(*) FILTER (WHERE score = 1), count(*) FILTER (WHERE score = -1)
FROM cur WHERE recording_mbid IS NOT NULL GROUP BY recording_mbid
