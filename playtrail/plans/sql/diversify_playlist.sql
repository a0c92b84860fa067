-- Per user: recordings scored by plays, at most about two per artist, then 50 in seeded MD5 order.
WITH s AS (SELECT user_id, recording_mbid, count(*) AS score FROM listens
           WHERE recording_mbid IS NOT NULL AND recording_mbid <> '' AND recording_mbid IN (SELECT recording_mbid FROM recordings) GROUP BY 1, 2),
c AS (SELECT s.*, unnest(list_distinct(r.artist_mbids)) AS artist_mbid FROM s JOIN recordings r USING (recording_mbid)),
k AS (SELECT DISTINCT user_id, recording_mbid, score FROM (
        SELECT *, rank() OVER (PARTITION BY user_id, artist_mbid ORDER BY score DESC) AS ar FROM c) WHERE ar <= 2),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY md5('jams' || recording_mbid), recording_mbid) AS pos FROM k)
SELECT user_id, CAST(pos AS INTEGER) AS pos, recording_mbid, score FROM o WHERE pos <= 50
