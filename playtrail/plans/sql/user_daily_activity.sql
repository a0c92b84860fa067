-- Listens per user, weekday and hour in the last complete calendar year.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('year', d) - INTERVAL 1 YEAR AS s, date_trunc('year', d) AS e FROM anchor)
SELECT user_id, dayname(listened_at) AS day, CAST(hour(listened_at) AS INTEGER) AS hour, count(*) AS listen_count
FROM listens, win WHERE listened_at >= win.s AND listened_at < win.e
GROUP BY ALL
