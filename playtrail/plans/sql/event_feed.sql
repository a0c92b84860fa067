-- Every post before July 2025 that reaches an account: public ones by followed accounts, own ones, and those sent by name.
WITH e AS (SELECT * FROM user_events WHERE created < TIMESTAMP '2025-07-01'),
r AS (SELECT user_id, event_id FROM e
      WHERE event_type IN ('recording_pin', 'recording_recommendation', 'review', 'personal_recording_recommendation', 'notification')
      UNION SELECT f.user_0, event_id FROM e JOIN follows f ON f.user_1 = e.user_id
      WHERE f.relationship_type = 'follow' AND event_type IN ('recording_pin', 'recording_recommendation', 'review')
      UNION SELECT unnest(recipients), event_id FROM e WHERE event_type = 'personal_recording_recommendation')
SELECT r.user_id, CAST(row_number() OVER (PARTITION BY r.user_id ORDER BY e.created DESC, e.event_id DESC) AS INTEGER) AS pos,
       e.event_id, e.event_type, e.user_id AS author_id, e.created,
       e.event_type IN ('recording_pin', 'recording_recommendation', 'personal_recording_recommendation')
       AND EXISTS (SELECT 1 FROM e x WHERE x.event_type = 'hide' AND x.user_id = r.user_id AND x.target_id = e.event_id) AS hidden
FROM r JOIN e ON e.event_id = r.event_id WHERE r.user_id IN (SELECT user_id FROM users)
