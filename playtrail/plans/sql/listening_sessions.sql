-- Sessions of mapped listens: gaps above 300 s open a session; a listen is skipped when the next starts 30 s early.
WITH l AS (SELECT l.user_id, l.listened_at, l.recording_msid, l.recording_mbid, l.created,
                  CAST(coalesce(floor(r.length / 1000), 180) AS BIGINT) AS duration, epoch(l.listened_at) AS ts
           FROM listens l LEFT JOIN recordings r ON r.recording_mbid = l.recording_mbid
           WHERE l.recording_mbid IS NOT NULL AND l.recording_mbid <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, recording_msid, created, recording_mbid) AS tie FROM l),
d AS (SELECT *, CAST(ts - lag(ts) OVER w - lag(duration) OVER w AS BIGINT) AS difference FROM o
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, recording_msid, created, recording_mbid, tie)),
s AS (SELECT *, sum(CASE WHEN difference > 300 THEN 1 ELSE 0 END) OVER w AS session_id, lead(difference) OVER w AS nd FROM d
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, recording_msid, created, recording_mbid, tie ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT user_id, listened_at, recording_msid, recording_mbid, duration, difference, CAST(session_id AS BIGINT) AS session_id,
       CASE WHEN nd IS NULL THEN NULL ELSE nd < -30 END AS skipped
FROM s
