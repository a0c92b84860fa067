-- Listens up to 2025-06-01 of users that still exist, with user names.
SELECT l.*, u.user_name FROM listens l JOIN users u USING (user_id) WHERE l.listened_at <= TIMESTAMP '2025-06-01'
