-- Day part of most distinct events per visitor, ties to the lowest label.
WITH d AS (SELECT DISTINCT event_id, user_id, (4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - ' || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR AS day_part FROM web_events),
c AS (SELECT user_id, day_part, count(*) AS n FROM d GROUP BY user_id, day_part),
r AS (SELECT user_id, day_part, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, day_part) AS rn FROM c)
SELECT user_id, day_part AS favorite_day_part FROM r WHERE rn = 1
