-- Per user and artist country: distinct credited artists and the listens crediting them, 2024.
WITH c AS (SELECT user_id, unnest(list_distinct(list_filter(artist_credit_mbids, lambda x: x IS NOT NULL AND x <> ''))) AS artist_mbid
           FROM listens WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01')
SELECT c.user_id, a.country_code, count(DISTINCT c.artist_mbid) AS artist_count, count(*) AS listen_count
FROM c JOIN artists a USING (artist_mbid) WHERE a.country_code IS NOT NULL GROUP BY 1, 2
