-- From each user's full artist chart of the last complete year: artists and listens per artist country.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
credited AS (
  SELECT user_id, artist_name AS submitted, NULLIF(a, '') AS artist_mbid
  FROM (SELECT user_id, artist_name, CASE WHEN len(artist_credit_mbids) > 0 THEN artist_credit_mbids ELSE [NULL::VARCHAR] END AS arr FROM l) x,
       unnest(x.arr) AS t(a)),
named AS (SELECT c.user_id, c.artist_mbid, coalesce(ar.artist_name, c.submitted) AS artist_name
          FROM credited c LEFT JOIN artists ar ON ar.artist_mbid = c.artist_mbid),
g AS (SELECT user_id, min(artist_name) AS artist_name, artist_mbid, count(*) AS listen_count FROM named GROUP BY user_id, lower(artist_name), artist_mbid),
ch AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, artist_name DESC NULLS LAST, artist_mbid DESC NULLS LAST) AS rk FROM g)
SELECT ch.user_id, a.country_code, count(*) AS artist_count, sum(ch.listen_count) AS listen_count, arg_min(ch.artist_name, ch.rk) AS top_artist
FROM ch JOIN artists a ON a.artist_mbid = ch.artist_mbid WHERE a.country_code IS NOT NULL GROUP BY 1, 2
