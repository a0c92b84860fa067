-- Per user: the newest 25 events of the last 7 days: listens, new follows and public posts by followed accounts or the
-- user, and what was sent to the user by name.
WITH a AS (SELECT max(listened_at) AS t FROM listens),
u AS (SELECT listened_at, user_id, recording_msid, arg_min(recording_name, created) AS recording_name
      FROM listens, a WHERE listened_at > a.t - INTERVAL 7 DAY AND listened_at <= a.t GROUP BY 1, 2, 3),
post AS (SELECT e.* FROM user_events e, a WHERE e.created > a.t - INTERVAL 7 DAY AND e.created <= a.t),
le AS (SELECT user_id AS actor_id, 'listen' AS event_type, listened_at AS created,
              concat_ws(':', 'listen', CAST(user_id AS VARCHAR), CAST(epoch_us(listened_at) AS VARCHAR), recording_msid) AS event_id,
              recording_msid, recording_name, CAST(NULL AS VARCHAR) AS recording_mbid, CAST(NULL AS VARCHAR) AS message,
              CAST(NULL AS BIGINT) AS other_user_id FROM u),
fe AS (SELECT user_0 AS actor_id, 'follow' AS event_type, min(f.created) AS created,
              concat_ws(':', 'follow', CAST(user_0 AS VARCHAR), CAST(user_1 AS VARCHAR)) AS event_id,
              NULL, NULL, NULL, NULL, user_1 AS other_user_id
       FROM follows f, a WHERE relationship_type = 'follow' AND f.created > a.t - INTERVAL 7 DAY AND f.created <= a.t
       GROUP BY user_0, user_1),
pe AS (SELECT user_id AS actor_id, event_type, created, 'post:' || event_id AS event_id, recording_msid, NULL, recording_mbid, message, NULL
       FROM post WHERE event_type IN ('recording_pin', 'recording_recommendation', 'review')),
ev AS (SELECT * FROM le UNION ALL SELECT * FROM fe UNION ALL SELECT * FROM pe),
rcpt AS (SELECT DISTINCT user_0 AS user_id, user_1 AS actor_id FROM follows WHERE relationship_type = 'follow' AND user_0 IS NOT NULL AND user_1 IS NOT NULL
         UNION SELECT DISTINCT actor_id AS user_id, actor_id FROM ev),
sent AS (SELECT user_id, event_id FROM post WHERE event_type IN ('personal_recording_recommendation', 'notification')
         UNION SELECT unnest(recipients), event_id FROM post WHERE event_type = 'personal_recording_recommendation'),
c AS (SELECT r.user_id, ev.* FROM ev JOIN rcpt r ON r.actor_id = ev.actor_id
      UNION ALL
      SELECT s.user_id, p.user_id, event_type, created, 'post:' || p.event_id, recording_msid, NULL, recording_mbid, message, NULL
      FROM sent s JOIN post p ON p.event_id = s.event_id WHERE s.user_id IS NOT NULL),
h AS (SELECT DISTINCT x.user_id, 'post:' || x.target_id AS event_id FROM user_events x JOIN user_events y ON y.event_id = x.target_id
      WHERE x.event_type = 'hide' AND y.event_type IN ('recording_pin', 'recording_recommendation', 'personal_recording_recommendation')),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created DESC, event_id) AS pos FROM c)
SELECT p.user_id, CAST(pos AS INTEGER) AS pos, actor_id, event_type, created, p.event_id, recording_msid, recording_name, recording_mbid,
       message, other_user_id, h.event_id IS NOT NULL AS hidden
FROM p LEFT JOIN h ON h.user_id = p.user_id AND h.event_id = p.event_id WHERE pos <= 25
