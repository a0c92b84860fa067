-- Each release's own first front non-PDF image, else the first of its group's earliest edition that has one.
WITH img AS (
  SELECT r.release_mbid, r.release_group_mbid, r.date_year, r.date_month, r.date_day,
         (SELECT c.caa_id FROM unnest(r.cover_art) AS u(c)
          WHERE c.is_front AND coalesce(c.mime_type, '') <> 'application/pdf'
          ORDER BY coalesce(c.ordering, 2147483647), c.caa_id LIMIT 1) AS own
  FROM releases r),
best AS (SELECT release_group_mbid,
                arg_min(own, (date_year IS NULL, date_year, date_month IS NULL, date_month, date_day IS NULL, date_day, release_mbid)) AS g_img,
                arg_min(release_mbid, (date_year IS NULL, date_year, date_month IS NULL, date_month, date_day IS NULL, date_day, release_mbid)) AS g_rel
         FROM img WHERE own IS NOT NULL GROUP BY 1)
SELECT i.release_mbid, coalesce(i.own, b.g_img) AS caa_id, CASE WHEN i.own IS NOT NULL THEN i.release_mbid ELSE b.g_rel END AS caa_release_mbid
FROM img i LEFT JOIN best b USING (release_group_mbid)
