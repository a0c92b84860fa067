-- The catalog id chosen by the most users per text id, when at least three agree.
WITH v AS (SELECT recording_msid, recording_mbid, count(DISTINCT user_id) AS votes, max(created) AS newest
           FROM user_mapping GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY recording_msid ORDER BY votes DESC, newest DESC, recording_mbid) AS rn
      FROM v WHERE votes >= 3)
SELECT recording_msid, recording_mbid, votes FROM r WHERE rn = 1
