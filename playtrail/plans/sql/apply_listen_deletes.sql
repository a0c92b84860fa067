-- Listens with no deletion request for their key.
SELECT l.* FROM listens l
WHERE NOT EXISTS (SELECT 1 FROM listen_deletes d
                  WHERE d.user_id = l.user_id AND d.listened_at = l.listened_at AND d.recording_msid = l.recording_msid)
