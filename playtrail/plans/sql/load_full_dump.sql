-- A full dump keeps every row and adds the year and month of its event time.
SELECT *, CAST(year(listened_at) AS INTEGER) AS year, CAST(month(listened_at) AS INTEGER) AS month FROM listens
