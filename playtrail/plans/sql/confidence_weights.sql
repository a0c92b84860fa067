-- Confidence values of play counts in the recommender's matrix window.
WITH a AS (SELECT max(listened_at) AS t FROM listens),
w AS (SELECT l.* FROM listens l, a WHERE l.listened_at >= date_trunc('month', a.t - INTERVAL 180 DAY) AND l.listened_at <= a.t
        AND recording_mbid IS NOT NULL AND recording_mbid <> ''),
c AS (SELECT user_id, recording_mbid, count(*) AS playcount FROM w GROUP BY 1, 2),
u AS (SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) AS INTEGER) AS user_index FROM (SELECT DISTINCT user_id FROM c)),
r AS (SELECT recording_mbid, CAST(row_number() OVER (ORDER BY recording_mbid) AS INTEGER) AS recording_id FROM (SELECT DISTINCT recording_mbid FROM c))
SELECT u.user_index, r.recording_id, c.playcount,
       CAST(CASE WHEN playcount = 0 THEN 0 WHEN playcount = 1 THEN 20 ELSE 30 + least(playcount, 20) END AS FLOAT) AS transformed_listencount
FROM c JOIN u USING (user_id) JOIN r USING (recording_mbid)
