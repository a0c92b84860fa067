-- The nine reporting periods' chart and activity windows, anchored on the latest listen.
WITH a AS (SELECT max(listened_at) AS t, date_trunc('day', max(listened_at)) AS d FROM listens),
b AS (SELECT t, d,
             date_trunc('week', d - INTERVAL 1 DAY) AS tw,
             date_trunc('month', CASE WHEN day(d) = 1 THEN d - INTERVAL 1 DAY ELSE d END) AS tm,
             date_trunc('year', CASE WHEN month(d) = 1 AND day(d) = 1 THEN d - INTERVAL 1 DAY ELSE d END) AS ty,
             date_trunc('week', d) AS w, date_trunc('month', d) AS m, date_trunc('quarter', d) AS q,
             CASE WHEN month(d) < 7 THEN date_trunc('year', d) ELSE date_trunc('year', d) + INTERVAL 6 MONTH END AS h,
             date_trunc('year', d) AS y FROM a)
SELECT * FROM (
  SELECT 'this_week' AS period, tw AS start, d AS "end", tw - INTERVAL 7 DAY AS act_start, 'day' AS bucket FROM b UNION ALL
  SELECT 'this_month', tm, d, tm - INTERVAL 1 MONTH, 'day' FROM b UNION ALL
  SELECT 'this_year', ty, d, ty - INTERVAL 1 YEAR, 'month' FROM b UNION ALL
  SELECT 'week', w - INTERVAL 7 DAY, w, w - INTERVAL 14 DAY, 'day' FROM b UNION ALL
  SELECT 'month', m - INTERVAL 1 MONTH, m, m - INTERVAL 2 MONTH, 'day' FROM b UNION ALL
  SELECT 'quarter', q - INTERVAL 3 MONTH, q, q - INTERVAL 6 MONTH, 'day' FROM b UNION ALL
  SELECT 'half_yearly', h - INTERVAL 6 MONTH, h, h - INTERVAL 12 MONTH, 'month' FROM b UNION ALL
  SELECT 'year', y - INTERVAL 1 YEAR, y, y - INTERVAL 2 YEAR, 'month' FROM b UNION ALL
  SELECT 'all_time', TIMESTAMP '2002-01-01', t + INTERVAL 1 SECOND, TIMESTAMP '2002-01-01', 'year' FROM b)
