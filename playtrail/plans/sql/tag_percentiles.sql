-- Per source and tag, each recording's popularity percentile (0 the most popular).
WITH gt AS (SELECT release_group_mbid, arg_min(group_tags, release_mbid) AS tags FROM releases GROUP BY 1),
rg AS (SELECT DISTINCT r.release_group_mbid, t.recording_mbid FROM releases r, unnest(r.tracks) AS u(t)),
v AS (
  SELECT recording_mbid, 'recording' AS source, t.tag, t.tag_count FROM recordings, unnest(tags) AS u(t)
  UNION ALL
  SELECT r.recording_mbid, 'artist', t.tag, t.tag_count
  FROM (SELECT recording_mbid, unnest(list_distinct(artist_mbids)) AS artist_mbid FROM recordings) r
       JOIN artists a USING (artist_mbid), unnest(a.tags) AS u(t)
  UNION ALL
  SELECT rg.recording_mbid, 'release_group', t.tag, t.tag_count FROM rg JOIN gt USING (release_group_mbid), unnest(gt.tags) AS u(t)),
s AS (SELECT source, tag, recording_mbid, sum(tag_count) AS tag_count FROM v GROUP BY 1, 2, 3),
p AS (SELECT NULLIF(recording_mbid, '') AS recording_mbid, count(*) AS pop FROM listens WHERE NULLIF(recording_mbid, '') IS NOT NULL GROUP BY 1),
j AS (SELECT s.*, coalesce(p.pop, 0) AS pop FROM s LEFT JOIN p USING (recording_mbid)),
d AS (SELECT *, dense_rank() OVER (PARTITION BY source, tag ORDER BY pop DESC) AS dr FROM j),
m AS (SELECT *, max(dr) OVER (PARTITION BY source, tag) AS mx FROM d)
SELECT source, tag, recording_mbid, tag_count, CASE WHEN mx = 1 THEN 1.0 ELSE (dr - 1) / (mx - 1) END AS percent FROM m
