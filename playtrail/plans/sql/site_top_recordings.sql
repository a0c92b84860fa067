-- Site-wide top 1000 tracks of the last complete year, each user's count capped at 500.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
u AS (SELECT user_id, lower(recording_name) AS a, lower(artist_name) AS b, lower(release_name) AS c,
             NULLIF(recording_mbid, '') AS recording_mbid, NULLIF(release_mbid, '') AS release_mbid,
             min(recording_name) AS track_name, min(artist_name) AS artist_name, min(release_name) AS release_name, count(*) AS n
      FROM l GROUP BY 1, 2, 3, 4, 5, 6),
s AS (SELECT min(track_name) AS track_name, min(artist_name) AS artist_name, min(release_name) AS release_name,
             recording_mbid, release_mbid, sum(least(n, 500)) AS listen_count FROM u GROUP BY a, b, c, recording_mbid, release_mbid),
r AS (SELECT *, row_number() OVER (ORDER BY listen_count DESC, track_name DESC NULLS LAST, artist_name DESC NULLS LAST, release_name DESC NULLS LAST,
                                   recording_mbid DESC NULLS LAST, release_mbid DESC NULLS LAST) AS rk, count(*) OVER () AS total FROM s)
SELECT CAST(rk AS INTEGER) AS rank, track_name, artist_name, release_name, recording_mbid, release_mbid, CAST(listen_count AS BIGINT) AS listen_count, total
FROM r WHERE rk <= 1000
