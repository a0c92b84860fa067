-- Tags on more than 20 entities of a type, with per-type counts above the floor summed.
WITH gt AS (SELECT release_group_mbid, arg_min(group_tags, release_mbid) AS tags FROM releases GROUP BY 1),
e AS (
  SELECT 'artist' AS entity, unnest(list_distinct(list_transform(tags, lambda t: t.tag))) AS tag FROM artists
  UNION ALL SELECT 'recording', unnest(list_distinct(list_transform(tags, lambda t: t.tag))) FROM recordings
  UNION ALL SELECT 'release_group', unnest(list_distinct(list_transform(tags, lambda t: t.tag))) FROM gt),
c AS (SELECT entity, tag, count(*) AS cnt FROM e GROUP BY 1, 2 HAVING count(*) > 20)
SELECT tag, sum(cnt) AS cnt FROM c GROUP BY tag
