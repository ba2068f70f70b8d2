-- Distinct events per visitor.
SELECT user_id, count(DISTINCT event_id)::BIGINT AS events
FROM web_events
GROUP BY user_id
