-- Per catalog artist: top 10 listeners of the last complete year, with totals.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor),
l AS (SELECT l.* FROM listens l, win WHERE l.listened_at >= win.s AND l.listened_at < win.e),
c AS (SELECT user_id, unnest(list_distinct(list_filter(artist_credit_mbids, lambda x: x IS NOT NULL AND x <> ''))) AS artist_mbid FROM l),
p AS (SELECT artist_mbid, user_id, count(*) AS listen_count FROM c WHERE artist_mbid IN (SELECT artist_mbid FROM artists) GROUP BY 1, 2),
r AS (SELECT *, sum(listen_count) OVER (PARTITION BY artist_mbid) AS total_listen_count, count(*) OVER (PARTITION BY artist_mbid) AS total_user_count,
             row_number() OVER (PARTITION BY artist_mbid ORDER BY listen_count DESC, user_id) AS rk FROM p)
SELECT r.artist_mbid, a.artist_name, CAST(total_listen_count AS BIGINT) AS total_listen_count, total_user_count, CAST(rk AS INTEGER) AS rank, user_id, listen_count
FROM r JOIN artists a USING (artist_mbid) WHERE rk <= 10
