-- Site-wide listens per day over the last complete month and the month before it.
WITH anchor AS (SELECT date_trunc('day', max(listened_at)) AS d FROM listens),
win AS (SELECT date_trunc('month', d) - INTERVAL 2 MONTH AS s, date_trunc('month', d) AS e FROM anchor),
days AS (SELECT unnest(generate_series(s, e - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS from_ts FROM win),
counts AS (
  SELECT date_trunc('day', listened_at) AS from_ts, count(*) AS n
  FROM listens, win WHERE listened_at >= win.s AND listened_at < win.e GROUP BY 1
)
SELECT strftime(d.from_ts, '%d %B %Y') AS time_range, d.from_ts,
       d.from_ts + INTERVAL 1 DAY - INTERVAL 1 SECOND AS to_ts, coalesce(c.n, 0) AS listen_count
FROM days d LEFT JOIN counts c USING (from_ts)
