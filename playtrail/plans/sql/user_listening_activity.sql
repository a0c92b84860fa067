-- Per user, listens per day over the last complete month and the month before it, zero-filled.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('month', d) - INTERVAL 2 MONTH AS s, date_trunc('month', d) AS e FROM anchor),
days AS (SELECT unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS from_ts FROM win),
inr AS (SELECT l.* FROM listens l, win WHERE listened_at >= win.s AND listened_at < win.e),
users_in AS (SELECT DISTINCT user_id FROM inr),
counts AS (SELECT user_id, date_trunc('day', listened_at) AS from_ts, count(*) AS n FROM inr GROUP BY 1, 2)
SELECT u.user_id, strftime(d.from_ts, '%d %B %Y') AS time_range, d.from_ts,
       d.from_ts + INTERVAL 1 DAY - INTERVAL 1 SECOND AS to_ts, coalesce(c.n, 0) AS listen_count
FROM users_in u CROSS JOIN days d LEFT JOIN counts c ON c.user_id = u.user_id AND c.from_ts = d.from_ts
