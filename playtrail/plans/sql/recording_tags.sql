-- Positive summed tag votes per recording from itself, its artists and its release groups.
WITH gt AS (SELECT release_group_mbid, arg_min(group_tags, release_mbid) AS tags FROM releases GROUP BY 1),
rg AS (SELECT DISTINCT r.release_group_mbid, t.recording_mbid FROM releases r, unnest(r.tracks) AS u(t)),
v AS (
  SELECT recording_mbid, 'recording' AS source, t.tag, t.tag_count, t.genre FROM recordings, unnest(tags) AS u(t)
  UNION ALL
  SELECT r.recording_mbid, 'artist', t.tag, t.tag_count, t.genre
  FROM (SELECT recording_mbid, unnest(list_distinct(artist_mbids)) AS artist_mbid FROM recordings) r
       JOIN artists a USING (artist_mbid), unnest(a.tags) AS u(t)
  UNION ALL
  SELECT rg.recording_mbid, 'release_group', t.tag, t.tag_count, t.genre FROM rg JOIN gt USING (release_group_mbid), unnest(gt.tags) AS u(t))
SELECT recording_mbid, source, tag, sum(tag_count) AS tag_count, bool_or(coalesce(genre, false)) AS genre
FROM v GROUP BY 1, 2, 3 HAVING sum(tag_count) > 0
