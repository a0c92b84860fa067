-- Tag pairs over the distinct tag-name sets of artists, recordings and release groups; each set adds 2.
WITH gt AS (SELECT release_group_mbid, arg_min(group_tags, release_mbid) AS tags FROM releases GROUP BY 1),
sets AS (
  SELECT list_sort(list_distinct(list_transform(tags, lambda t: t.tag))) AS s FROM artists WHERE len(tags) > 0
  UNION ALL SELECT list_sort(list_distinct(list_transform(tags, lambda t: t.tag))) FROM recordings WHERE len(tags) > 0
  UNION ALL SELECT list_sort(list_distinct(list_transform(tags, lambda t: t.tag))) FROM gt WHERE len(tags) > 0),
d AS (SELECT DISTINCT s FROM sets WHERE len(s) > 0),
p AS (SELECT a.t AS tag_0, b.t AS tag_1 FROM (SELECT s, unnest(s) AS t FROM d) a JOIN (SELECT s, unnest(s) AS t FROM d) b
        ON a.s = b.s AND a.t < b.t)
SELECT tag_0, tag_1, count(*) * 2 AS count FROM p GROUP BY 1, 2
