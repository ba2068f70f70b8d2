-- Events, visitors, first-time visitors and session starts per UTC day.
WITH d AS (SELECT DISTINCT event_id, user_id, epoch_s, to_timestamp(epoch_s)::DATE AS day FROM web_events),
m AS (
    SELECT *, epoch_s - lag(epoch_s) OVER w AS gap, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM d WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, event_id)
)
SELECT day, count(*) AS events, count(DISTINCT user_id) AS visitors,
       count(DISTINCT CASE WHEN day = first_day THEN user_id END) AS new_visitors,
       count_if(gap IS NULL OR gap > 300)::BIGINT AS sessions
FROM m GROUP BY day
