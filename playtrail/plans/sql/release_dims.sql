-- Release rows with album credit, first release year of the album and chosen cover.
WITH img AS (
  SELECT r.release_mbid, r.release_group_mbid, r.date_year, r.date_month, r.date_day,
         (SELECT c.caa_id FROM unnest(r.cover_art) AS u(c)
          WHERE c.is_front AND coalesce(c.mime_type, '') <> 'application/pdf'
          ORDER BY coalesce(c.ordering, 2147483647), c.caa_id LIMIT 1) AS own
  FROM releases r),
best AS (SELECT release_group_mbid,
                arg_min(own, (date_year IS NULL, date_year, date_month IS NULL, date_month, date_day IS NULL, date_day, release_mbid)) AS g_img,
                arg_min(release_mbid, (date_year IS NULL, date_year, date_month IS NULL, date_month, date_day IS NULL, date_day, release_mbid)) AS g_rel
         FROM img WHERE own IS NOT NULL GROUP BY 1),
fy AS (SELECT release_group_mbid, CAST(min(date_year) AS INTEGER) AS y FROM releases GROUP BY 1)
SELECT r.release_mbid, r.release_group_mbid, r.release_name, r.artist_credit_name AS album_artist_name,
       list_transform(r.artists, lambda a: a.artist_mbid) AS artist_credit_mbids, fy.y AS first_release_year,
       coalesce(i.own, b.g_img) AS caa_id, CASE WHEN i.own IS NOT NULL THEN r.release_mbid ELSE b.g_rel END AS caa_release_mbid
FROM releases r JOIN img i USING (release_mbid) LEFT JOIN best b ON b.release_group_mbid = r.release_group_mbid
     JOIN fy ON fy.release_group_mbid = r.release_group_mbid
