-- Floored percentage of visitors signed in for at least one event.
WITH u AS (
    SELECT user_id, bool_or(coalesce(signed_in, false)) AS s FROM web_events GROUP BY user_id
)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE s) * 100) // count(*) END::BIGINT AS pct
FROM u
