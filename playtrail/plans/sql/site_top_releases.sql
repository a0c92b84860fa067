-- Site-wide top 1000 releases of the last complete year, each user's count capped at 500.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
n AS (SELECT l.user_id, NULLIF(l.release_mbid, '') AS release_mbid,
             CASE WHEN r.release_mbid IS NOT NULL THEN r.release_name ELSE l.release_name END AS release_name,
             CASE WHEN r.release_mbid IS NOT NULL THEN r.artist_credit_name ELSE l.artist_name END AS artist_name
      FROM l LEFT JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '')),
u AS (SELECT user_id, lower(release_name) AS a, lower(artist_name) AS b, release_mbid, min(release_name) AS release_name,
             min(artist_name) AS artist_name, count(*) AS n
      FROM n WHERE release_name IS NOT NULL AND release_name <> '' GROUP BY 1, 2, 3, 4),
s AS (SELECT min(release_name) AS release_name, min(artist_name) AS artist_name, release_mbid, sum(least(n, 500)) AS listen_count FROM u GROUP BY a, b, release_mbid),
r AS (SELECT *, row_number() OVER (ORDER BY listen_count DESC, release_name DESC NULLS LAST, artist_name DESC NULLS LAST, release_mbid DESC NULLS LAST) AS rk,
             count(*) OVER () AS total FROM s)
SELECT CAST(rk AS INTEGER) AS rank, release_name, artist_name, release_mbid, CAST(listen_count AS BIGINT) AS listen_count, total FROM r WHERE rk <= 1000
