-- Each user's top 50 artists, tracks and albums of 2024.
WITH l AS (SELECT * FROM listens WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01'),
credited AS (
  SELECT user_id, artist_name AS submitted, NULLIF(a, '') AS artist_mbid
  FROM (SELECT user_id, artist_name, CASE WHEN len(artist_credit_mbids) > 0 THEN artist_credit_mbids ELSE [NULL::VARCHAR] END AS arr FROM l) x,
       unnest(x.arr) AS t(a)),
named AS (SELECT c.user_id, c.artist_mbid, coalesce(ar.artist_name, c.submitted) AS artist_name FROM credited c LEFT JOIN artists ar ON ar.artist_mbid = c.artist_mbid),
ga AS (SELECT user_id, min(artist_name) AS name, artist_mbid AS mbid, count(*) AS listen_count FROM named GROUP BY user_id, lower(artist_name), artist_mbid),
gr AS (SELECT user_id, min(recording_name) AS name, min(artist_name) AS an, min(release_name) AS rn,
              NULLIF(recording_mbid, '') AS mbid, NULLIF(release_mbid, '') AS relm, count(*) AS listen_count
       FROM l GROUP BY user_id, lower(recording_name), lower(artist_name), lower(release_name), NULLIF(recording_mbid, ''), NULLIF(release_mbid, '')),
ng AS (SELECT l.user_id, r.release_group_mbid,
              CASE WHEN r.release_mbid IS NOT NULL THEN r.release_group_name ELSE l.release_name END AS gname,
              CASE WHEN r.release_mbid IS NOT NULL THEN r.artist_credit_name ELSE l.artist_name END AS an
       FROM l LEFT JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '')),
gg AS (SELECT user_id, min(gname) AS name, min(an) AS an, release_group_mbid AS mbid, count(*) AS listen_count
       FROM ng WHERE gname IS NOT NULL AND gname <> '' GROUP BY user_id, lower(gname), lower(an), release_group_mbid),
ra AS (SELECT user_id, 'artists' AS entity, row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, name DESC NULLS LAST, mbid DESC NULLS LAST) AS rk,
              name, mbid, listen_count, count(*) OVER (PARTITION BY user_id) AS entity_count FROM ga),
rr AS (SELECT user_id, 'recordings', row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, name DESC NULLS LAST, an DESC NULLS LAST, rn DESC NULLS LAST,
              mbid DESC NULLS LAST, relm DESC NULLS LAST), name, mbid, listen_count, count(*) OVER (PARTITION BY user_id) FROM gr),
rg AS (SELECT user_id, 'release_groups', row_number() OVER (PARTITION BY user_id ORDER BY listen_count DESC, name DESC NULLS LAST, an DESC NULLS LAST, mbid DESC NULLS LAST),
              name, mbid, listen_count, count(*) OVER (PARTITION BY user_id) FROM gg),
u AS (SELECT * FROM ra UNION ALL SELECT * FROM rr UNION ALL SELECT * FROM rg)
SELECT user_id, entity, CAST(rk AS INTEGER) AS rank, name, mbid, listen_count, entity_count FROM u WHERE rk <= 50
