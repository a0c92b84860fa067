SELECT l.*
FROM listens l
LEFT JOIN (SELECT user_id, max(created) AS purged_to FROM user_events WHERE event_type = 'purge_listens' GROUP BY user_id) p USING (user_id)
WHERE p.purged_to IS NULL OR l.created > p.purged_to
