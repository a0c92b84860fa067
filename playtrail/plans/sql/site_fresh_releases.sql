-- Albums first released within 30 days of 2025-06-15, one release per album, with listens.
WITH d AS (SELECT *, try_cast(make_date(date_year, date_month, date_day) AS DATE) AS release_date FROM releases
           WHERE date_year IS NOT NULL AND date_month IS NOT NULL AND date_day IS NOT NULL),
f AS (SELECT release_group_mbid, arg_min(release_mbid, (release_date, release_mbid)) AS release_mbid, min(release_date) AS release_date
      FROM d WHERE release_date IS NOT NULL GROUP BY 1),
fresh AS (SELECT * FROM f WHERE release_date BETWEEN DATE '2025-05-16' AND DATE '2025-07-15'),
p AS (SELECT r.release_group_mbid, count(*) AS listen_count FROM listens l JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '') GROUP BY 1)
SELECT fresh.release_group_mbid, fresh.release_mbid, r.release_name, r.artist_credit_name, fresh.release_date,
       r.primary_type, r.secondary_type, p.listen_count, (SELECT count(*) FROM fresh) AS total
FROM fresh JOIN releases r USING (release_mbid) LEFT JOIN p ON p.release_group_mbid = fresh.release_group_mbid
