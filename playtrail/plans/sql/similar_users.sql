-- Pearson correlation of users' play counts over all recordings of the matrix window, top 25 per user.
WITH a AS (SELECT max(listened_at) AS t FROM listens),
w AS (SELECT l.* FROM listens l, a WHERE l.listened_at >= date_trunc('month', a.t - INTERVAL 180 DAY) AND l.listened_at <= a.t
        AND recording_mbid IS NOT NULL AND recording_mbid <> ''),
c AS (SELECT user_id, recording_mbid, CAST(count(*) AS DOUBLE) AS x FROM w GROUP BY 1, 2),
n AS (SELECT CAST(count(DISTINCT recording_mbid) AS DOUBLE) AS n FROM c),
m AS (SELECT user_id, sum(x) AS sx, sum(x * x) AS sxx FROM c GROUP BY 1),
x AS (SELECT a.user_id AS u, b.user_id AS v, sum(a.x * b.x) AS sxy FROM c a JOIN c b ON a.recording_mbid = b.recording_mbid AND a.user_id <> b.user_id GROUP BY 1, 2),
r AS (SELECT x.u AS user_id, x.v AS other_user_id,
             (n.n * x.sxy - mu.sx * mv.sx) / sqrt((n.n * mu.sxx - mu.sx * mu.sx) * (n.n * mv.sxx - mv.sx * mv.sx)) AS similarity
      FROM x JOIN m mu ON mu.user_id = x.u JOIN m mv ON mv.user_id = x.v, n),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, other_user_id) AS rk FROM r
      WHERE similarity IS NOT NULL AND NOT isnan(similarity) AND similarity >= 0)
SELECT user_id, other_user_id, similarity FROM k WHERE rk <= 25
