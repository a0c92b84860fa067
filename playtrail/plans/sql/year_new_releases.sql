-- Per user: albums first released in 2024 by an artist of the user's 50 most played credits of 2024.
WITH c AS (SELECT user_id, artist_credit_mbids, count(*) AS n FROM listens
           WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01' AND artist_credit_mbids IS NOT NULL GROUP BY 1, 2),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, array_to_string(artist_credit_mbids, ',')) AS rk FROM c) WHERE rk <= 50),
ta AS (SELECT DISTINCT user_id, unnest(artist_credit_mbids) AS artist_mbid FROM t),
fy AS (SELECT release_group_mbid FROM releases GROUP BY 1 HAVING min(date_year) = 2024),
ra AS (SELECT DISTINCT r.release_group_mbid, a.artist_mbid FROM releases r, unnest(r.artists) AS u(a) WHERE r.release_group_mbid IN (SELECT release_group_mbid FROM fy)),
nm AS (SELECT release_group_mbid, arg_min(release_group_name, release_mbid) AS release_group_name, arg_min(artist_credit_name, release_mbid) AS artist_credit_name
       FROM releases GROUP BY 1)
SELECT DISTINCT ta.user_id, ra.release_group_mbid, nm.release_group_name, nm.artist_credit_name
FROM ta JOIN ra USING (artist_mbid) JOIN nm USING (release_group_mbid)
