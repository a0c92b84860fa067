-- Per user, 2024 listens by the first release year of the album heard.
WITH fy AS (SELECT release_group_mbid, min(date_year) AS y FROM releases GROUP BY 1)
SELECT l.user_id, CAST(fy.y AS INTEGER) AS release_year, count(*) AS listen_count
FROM listens l JOIN releases r ON r.release_mbid = NULLIF(l.release_mbid, '') JOIN fy USING (release_group_mbid)
WHERE l.listened_at >= TIMESTAMP '2024-01-01' AND l.listened_at < TIMESTAMP '2025-01-01' AND fy.y IS NOT NULL GROUP BY 1, 2
