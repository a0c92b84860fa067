-- Each user's top 1000 tracks of the last complete year, keyed by names and ids.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
g AS (SELECT user_id, min(recording_name) AS track_name, min(artist_name) AS artist_name, min(release_name) AS release_name,
             NULLIF(recording_mbid, '') AS recording_mbid, NULLIF(release_mbid, '') AS release_mbid, count(*) AS listen_count
      FROM l GROUP BY user_id, lower(recording_name), lower(artist_name), lower(release_name), NULLIF(recording_mbid, ''), NULLIF(release_mbid, '')),
r AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS recordings_count,
             row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, track_name DESC NULLS LAST, artist_name DESC NULLS LAST,
                                release_name DESC NULLS LAST, recording_mbid DESC NULLS LAST, release_mbid DESC NULLS LAST) AS rk FROM g)
SELECT r.user_id, CAST(rk AS INTEGER) AS rank, track_name, artist_name, release_name, r.recording_mbid, release_mbid,
       rec.artist_mbids, listen_count, recordings_count
FROM r LEFT JOIN recordings rec ON rec.recording_mbid = r.recording_mbid WHERE rk <= 1000
