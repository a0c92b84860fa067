-- Followers of account 2 whose local day begins in the hour of 2025-07-01 00:30 UTC.
WITH u AS (SELECT user_id, coalesce(timezone, 'GMT') AS zone FROM users),
t AS (SELECT *, timezone(zone, TIMESTAMPTZ '2025-07-01 00:30:00+00') AS local FROM u)
SELECT user_id, zone, CAST(local AS DATE) AS local_date FROM t
WHERE hour(local) = 0 AND user_id IN (SELECT user_0 FROM follows WHERE user_1 = 2 AND relationship_type = 'follow')
