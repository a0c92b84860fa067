-- Followers and followed users of every user, both ends known.
WITH e AS (SELECT DISTINCT user_0, user_1 FROM follows
           WHERE relationship_type = 'follow'
             AND user_0 IN (SELECT user_id FROM users) AND user_1 IN (SELECT user_id FROM users)),
fr AS (SELECT user_1 AS user_id, list_sort(list(user_0)) AS l FROM e GROUP BY 1),
fg AS (SELECT user_0 AS user_id, list_sort(list(user_1)) AS l FROM e GROUP BY 1)
SELECT u.user_id, coalesce(fr.l, []::BIGINT[]) AS followers, coalesce(fg.l, []::BIGINT[]) AS following,
       len(coalesce(fr.l, []::BIGINT[]))::BIGINT AS follower_count, len(coalesce(fg.l, []::BIGINT[]))::BIGINT AS following_count
FROM users u LEFT JOIN fr USING (user_id) LEFT JOIN fg USING (user_id)
