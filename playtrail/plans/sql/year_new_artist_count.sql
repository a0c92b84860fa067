-- Per user active in 2024: artists whose first-ever listen by the user is in 2024.
WITH f AS (SELECT user_id, a AS artist_mbid, min(listened_at) AS first
           FROM (SELECT user_id, listened_at, unnest(list_distinct(list_filter(artist_credit_mbids, lambda x: x IS NOT NULL AND x <> ''))) AS a FROM listens)
           GROUP BY 1, 2),
n AS (SELECT user_id, count(*) AS c FROM f WHERE first >= TIMESTAMP '2024-01-01' AND first < TIMESTAMP '2025-01-01' GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM listens WHERE listened_at >= TIMESTAMP '2024-01-01' AND listened_at < TIMESTAMP '2025-01-01')
SELECT u.user_id, coalesce(n.c, 0) AS new_artists FROM u LEFT JOIN n USING (user_id)
