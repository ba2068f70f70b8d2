-- Events and visitors by day, day part and topic, with every subtotal.
WITH d AS (
    SELECT DISTINCT event_id, user_id, to_timestamp(epoch_s)::DATE AS d, hour(to_timestamp(epoch_s)) // 4 * 4 AS h,
           CASE WHEN topic IN ('Sport', 'Politics', 'Business') THEN topic ELSE 'Unknown' END AS t
    FROM web_events
)
SELECT d AS day, CASE WHEN grouping(h) = 1 THEN 'All' ELSE h || ' - ' || (h + 4) END AS day_part,
       CASE WHEN grouping(t) = 1 THEN 'All' ELSE t END AS topic,
       count(*) AS events, count(DISTINCT user_id) AS visitors
FROM d GROUP BY CUBE (d, h, t) HAVING count(*) > 0
