-- One document per user from the last complete year's artist chart, without blank names or malformed ids.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
credited AS (
  SELECT user_id, artist_name AS submitted, NULLIF(a, '') AS artist_mbid
  FROM (SELECT user_id, artist_name, CASE WHEN len(artist_credit_mbids) > 0 THEN artist_credit_mbids ELSE [NULL::VARCHAR] END AS arr FROM l) x,
       unnest(x.arr) AS t(a)),
named AS (SELECT c.user_id, c.artist_mbid, coalesce(ar.artist_name, c.submitted) AS artist_name FROM credited c LEFT JOIN artists ar ON ar.artist_mbid = c.artist_mbid),
g AS (SELECT user_id, min(artist_name) AS artist_name, artist_mbid, count(*) AS listen_count FROM named GROUP BY user_id, lower(artist_name), artist_mbid),
ch AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS artists_count,
              row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, artist_name DESC NULLS LAST, artist_mbid DESC NULLS LAST) AS rk FROM g),
c AS (SELECT *, (artist_name IS NULL OR regexp_replace(artist_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') = ''
                 OR (artist_mbid IS NOT NULL AND NOT regexp_full_match(artist_mbid, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'))) AS bad
      FROM ch WHERE rk <= 1000)
SELECT user_id, any_value(artists_count) - sum(CAST(bad AS BIGINT)) AS count,
       list({'artist_name': artist_name, 'artist_mbid': artist_mbid, 'listen_count': listen_count} ORDER BY rk) FILTER (WHERE NOT bad) AS artists
FROM c GROUP BY user_id HAVING count(*) FILTER (WHERE NOT bad) > 0
