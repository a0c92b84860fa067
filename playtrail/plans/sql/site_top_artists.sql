-- Site-wide top 1000 artists of the last complete year, each user's count capped at 500.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
credited AS (
  SELECT user_id, artist_name AS submitted, NULLIF(a, '') AS artist_mbid
  FROM (SELECT user_id, artist_name, CASE WHEN len(artist_credit_mbids) > 0 THEN artist_credit_mbids ELSE [NULL::VARCHAR] END AS arr FROM l) x,
       unnest(x.arr) AS t(a)),
named AS (SELECT c.user_id, c.artist_mbid, coalesce(ar.artist_name, c.submitted) AS artist_name
          FROM credited c LEFT JOIN artists ar ON ar.artist_mbid = c.artist_mbid),
u AS (SELECT user_id, lower(artist_name) AS k, artist_mbid, min(artist_name) AS artist_name, count(*) AS n FROM named GROUP BY 1, 2, 3),
s AS (SELECT k, artist_mbid, min(artist_name) AS artist_name, sum(least(n, 500)) AS listen_count FROM u GROUP BY k, artist_mbid),
r AS (SELECT *, row_number() OVER (ORDER BY listen_count DESC, artist_name DESC NULLS LAST, artist_mbid DESC NULLS LAST) AS rk,
             count(*) OVER () AS total FROM s)
SELECT CAST(rk AS INTEGER) AS rank, artist_name, artist_mbid, CAST(listen_count AS BIGINT) AS listen_count, total FROM r WHERE rk <= 1000
