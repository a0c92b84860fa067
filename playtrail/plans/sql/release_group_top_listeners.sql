-- Per release group heard: top 10 listeners of the last complete year, with totals; names from the group's least release id.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
p AS (SELECT r.release_group_mbid, l.user_id, count(*) AS listen_count FROM l JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '') GROUP BY 1, 2),
nm AS (SELECT release_group_mbid, arg_min(release_group_name, release_mbid) AS release_group_name, arg_min(artist_credit_name, release_mbid) AS artist_name
       FROM releases GROUP BY 1),
r AS (SELECT *, sum(listen_count) OVER (PARTITION BY release_group_mbid) AS total_listen_count, count(*) OVER (PARTITION BY release_group_mbid) AS total_user_count,
             row_number() OVER (PARTITION BY release_group_mbid ORDER BY listen_count DESC, user_id) AS rk FROM p)
SELECT r.release_group_mbid, nm.release_group_name, nm.artist_name, CAST(total_listen_count AS BIGINT) AS total_listen_count, total_user_count,
       CAST(rk AS INTEGER) AS rank, user_id, listen_count
FROM r JOIN nm USING (release_group_mbid) WHERE rk <= 10
