-- Artists together on various-artists releases (placeholders excluded); count > 2, scored against the top pair.
WITH va_ids AS (SELECT artist_mbid FROM artists WHERE artist_name = 'Various Artists'),
ph AS (SELECT artist_mbid FROM artists WHERE artist_name IN ('[unknown]', '[no artist]', '[anonymous]', '[traditional]', 'Various Artists')),
va AS (SELECT DISTINCT r.release_mbid FROM releases r, unnest(r.artists) AS u(a) WHERE a.artist_mbid IN (SELECT artist_mbid FROM va_ids)),
tr AS (SELECT r.release_mbid, t.recording_mbid FROM releases r, unnest(r.tracks) AS u(t) WHERE r.release_mbid IN (SELECT release_mbid FROM va)),
ra AS (SELECT DISTINCT tr.release_mbid, m.artist_mbid
       FROM tr JOIN (SELECT recording_mbid, unnest(artist_mbids) AS artist_mbid FROM recordings) m USING (recording_mbid)
       WHERE m.artist_mbid NOT IN (SELECT artist_mbid FROM ph)),
p AS (SELECT a.artist_mbid AS mbid0, b.artist_mbid AS mbid1, count(*) * 2 AS count
      FROM ra a JOIN ra b ON a.release_mbid = b.release_mbid AND a.artist_mbid < b.artist_mbid GROUP BY 1, 2),
k AS (SELECT * FROM p WHERE count > 2)
SELECT mbid0, mbid1, count, count / (SELECT max(count) FROM k) AS score FROM k
