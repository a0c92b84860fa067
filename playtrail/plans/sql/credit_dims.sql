-- Credit members per credit id, from the recording with the least id holding it, else the release with the least id.
WITH rc AS (SELECT artist_credit_id, arg_min(artists, recording_mbid) AS artists FROM recordings GROUP BY 1),
rl AS (SELECT artist_credit_id, arg_min(artists, release_mbid) AS artists FROM releases
       WHERE artist_credit_id NOT IN (SELECT artist_credit_id FROM rc WHERE artist_credit_id IS NOT NULL) GROUP BY 1),
c AS (SELECT * FROM rc UNION ALL SELECT * FROM rl)
SELECT artist_credit_id, CAST(i - 1 AS INTEGER) AS position, artists[i].artist_mbid AS artist_mbid,
       artists[i].artist_credit_name AS artist_credit_name, artists[i].join_phrase AS join_phrase
FROM c, range(1, len(artists) + 1) AS t(i)
