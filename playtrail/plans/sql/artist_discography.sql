-- Each artist's albums by listens, then first release year (newest first), then id.
WITH g AS (SELECT DISTINCT r.release_group_mbid, a.artist_mbid FROM releases r, unnest(r.artists) AS t(a) WHERE a.artist_mbid IS NOT NULL),
y AS (SELECT release_group_mbid, CAST(min(date_year) AS INTEGER) AS first_release_year FROM releases GROUP BY 1),
p AS (SELECT r.release_group_mbid, count(*) AS n FROM listens l JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '') GROUP BY 1)
SELECT g.artist_mbid,
       CAST(row_number() OVER (PARTITION BY g.artist_mbid ORDER BY coalesce(p.n, 0) DESC, y.first_release_year DESC NULLS LAST, g.release_group_mbid) AS INTEGER) AS pos,
       g.release_group_mbid, coalesce(p.n, 0) AS listen_count, y.first_release_year
FROM g JOIN y USING (release_group_mbid) LEFT JOIN p USING (release_group_mbid)
