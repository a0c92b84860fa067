-- Listens ingested in (2025-06-01, 2025-06-15] of users that still exist, with user names.
SELECT l.*, u.user_name FROM listens l JOIN users u USING (user_id)
WHERE l.created > TIMESTAMP '2025-06-01' AND l.created <= TIMESTAMP '2025-06-15'
