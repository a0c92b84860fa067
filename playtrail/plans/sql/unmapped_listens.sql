-- Each user's most played unmatched tracks of the last 180 days, newest first, minus hand-matched ones.
WITH a AS (SELECT max(listened_at) AS t FROM listens),
u AS (SELECT l.* FROM listens l, a WHERE listened_at >= a.t - INTERVAL 180 DAY AND listened_at <= a.t
        AND (recording_mbid IS NULL OR recording_mbid = '')
        AND regexp_replace(recording_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''
        AND regexp_replace(artist_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> ''),
p AS (SELECT user_id, recording_msid, count(*) AS listen_count, max(listened_at) AS latest_listened_at,
             min(recording_name) AS recording_name, min(artist_name) AS artist_name, min(release_name) AS release_name
      FROM u GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, latest_listened_at DESC, recording_msid) AS r FROM p) WHERE r <= 1000),
k AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM user_mapping m WHERE m.user_id = t.user_id AND m.recording_msid = t.recording_msid))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY latest_listened_at DESC, recording_msid) AS INTEGER) AS pos,
       recording_msid, recording_name, artist_name, release_name, listen_count, latest_listened_at
FROM k
