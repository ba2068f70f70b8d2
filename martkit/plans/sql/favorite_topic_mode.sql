-- Topic of most distinct events per visitor, ties to the lowest value.
WITH d AS (SELECT DISTINCT event_id, user_id, topic FROM web_events),
c AS (SELECT user_id, topic, count(*) AS n FROM d WHERE topic IS NOT NULL GROUP BY user_id, topic),
r AS (SELECT user_id, topic, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, topic) AS rn FROM c)
SELECT u.user_id, r.topic AS favorite_topic
FROM (SELECT DISTINCT user_id FROM web_events) u
LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
