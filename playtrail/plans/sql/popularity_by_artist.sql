-- Listens and distinct listeners per artist and recording, release or release group.
WITH l AS (SELECT user_id, NULLIF(recording_mbid, '') AS rec, NULLIF(release_mbid, '') AS rel,
                  list_distinct(list_filter(artist_credit_mbids, lambda x: x IS NOT NULL AND x <> '')) AS arts FROM listens),
a AS (SELECT l.user_id, l.rec, l.rel, r.release_group_mbid AS grp, unnest(l.arts) AS artist_mbid
      FROM l LEFT JOIN releases r ON r.release_mbid = l.rel),
e AS (SELECT 'recording' AS entity, artist_mbid, rec AS mbid, user_id FROM a
      UNION ALL SELECT 'release', artist_mbid, rel, user_id FROM a
      UNION ALL SELECT 'release_group', artist_mbid, grp, user_id FROM a)
SELECT entity, artist_mbid, mbid, count(*) AS listen_count, count(DISTINCT user_id) AS user_count FROM e WHERE mbid IS NOT NULL GROUP BY 1, 2, 3
