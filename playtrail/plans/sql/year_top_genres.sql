-- Each user's top 25 genres of 2024 from catalog genre votes, with shares of their total.
WITH gt AS (SELECT release_group_mbid, arg_min(group_tags, release_mbid) AS tags FROM releases GROUP BY 1),
rg AS (SELECT DISTINCT r.release_group_mbid, t.recording_mbid FROM releases r, unnest(r.tracks) AS u(t)),
v AS (
  SELECT recording_mbid, t.tag, t.tag_count, t.genre FROM recordings, unnest(tags) AS u(t)
  UNION ALL
  SELECT r.recording_mbid, t.tag, t.tag_count, t.genre
  FROM (SELECT recording_mbid, unnest(list_distinct(artist_mbids)) AS artist_mbid FROM recordings) r
       JOIN artists a USING (artist_mbid), unnest(a.tags) AS u(t)
  UNION ALL
  SELECT rg.recording_mbid, t.tag, t.tag_count, t.genre FROM rg JOIN gt USING (release_group_mbid), unnest(gt.tags) AS u(t)),
g AS (SELECT recording_mbid, tag AS genre, sum(tag_count) AS votes FROM v WHERE genre GROUP BY 1, 2),
pl AS (SELECT user_id, NULLIF(recording_mbid, '') AS recording_mbid, count(*) AS n FROM listens
       WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01'
         AND NULLIF(recording_mbid, '') IN (SELECT recording_mbid FROM recordings) GROUP BY 1, 2),
s AS (SELECT pl.user_id, g.genre, sum(pl.n * g.votes) AS genre_count FROM pl JOIN g USING (recording_mbid) GROUP BY 1, 2),
r AS (SELECT *, sum(genre_count) OVER (PARTITION BY user_id) AS total, rank() OVER (PARTITION BY user_id ORDER BY genre_count DESC) AS rk FROM s)
SELECT user_id, genre, CAST(genre_count AS BIGINT) AS genre_count, 100.0 * genre_count / total AS percent, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 25
