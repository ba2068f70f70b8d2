-- Floor of events with an action over session starts (seconds-within-hour rule), per visitor.
WITH d AS (SELECT DISTINCT event_id, user_id, epoch_s, action FROM web_events),
l AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS p FROM d),
g AS (SELECT *, coalesce(abs(epoch_s % 3600 - p % 3600), 0)::BIGINT AS gap FROM l),
s AS (
    SELECT *, (gap = 0 OR gap > 300) AS is_start,
           sum(CASE WHEN gap = 0 OR gap > 300 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY epoch_s, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS session_no
    FROM g
)
SELECT user_id, (count(action) // count(*) FILTER (WHERE is_start))::BIGINT AS mean_actions FROM s GROUP BY user_id
