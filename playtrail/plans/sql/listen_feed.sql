-- Per follower: the two newest listens of each followed user in the last 14 days, ten in all.
WITH a AS (SELECT max(listened_at) AS t FROM listens),
u AS (SELECT listened_at, user_id, recording_msid, arg_min(recording_name, created) AS recording_name
      FROM listens, a WHERE listened_at > a.t - INTERVAL 14 DAY AND listened_at <= a.t GROUP BY 1, 2, 3),
top2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, recording_msid) AS r FROM u) WHERE r <= 2),
e AS (SELECT DISTINCT user_0, user_1 FROM follows WHERE relationship_type = 'follow'),
c AS (SELECT e.user_0 AS user_id, t.user_id AS other_user_id, t.listened_at, t.recording_msid, t.recording_name
      FROM e JOIN top2 t ON t.user_id = e.user_1),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listened_at DESC, other_user_id, recording_msid) AS pos FROM c)
SELECT user_id, CAST(pos AS INTEGER) AS pos, other_user_id, listened_at, recording_msid, recording_name FROM p WHERE pos <= 10
