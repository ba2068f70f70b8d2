-- Pages by distinct click events, every page with an event a candidate; top 5.
WITH d AS (SELECT DISTINCT event_id, page_id, action FROM web_events WHERE page_id IS NOT NULL),
p AS (SELECT page_id, (count(*) FILTER (WHERE action = 'click'))::BIGINT AS n FROM d GROUP BY page_id),
r AS (SELECT row_number() OVER (ORDER BY n DESC, page_id)::INTEGER AS rank, page_id, n FROM p)
SELECT rank, page_id, n FROM r WHERE rank <= 5
