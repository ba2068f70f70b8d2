-- Floored percentage of distinct events made while signed in.
WITH d AS (SELECT DISTINCT event_id, signed_in FROM web_events)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE signed_in) * 100) // count(*) END::BIGINT AS pct
FROM d
