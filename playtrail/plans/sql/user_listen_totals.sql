-- Per user: distinct stored listen keys, first and last listen time; zero for users without listens.
WITH k AS (SELECT DISTINCT listened_at, user_id, recording_msid FROM listens),
t AS (SELECT user_id, count(*) AS n, min(listened_at) AS f, max(listened_at) AS l FROM k GROUP BY user_id),
everyone AS (SELECT user_id FROM users UNION SELECT user_id FROM t)
SELECT e.user_id, coalesce(t.n, 0) AS listen_count, t.f AS first_listened_at, t.l AS last_listened_at
FROM everyone e LEFT JOIN t USING (user_id)
