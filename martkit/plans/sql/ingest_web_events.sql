-- Distinct events with a known action and topic, columns unchanged.
SELECT DISTINCT * FROM web_events
WHERE action IN ('visit', 'click', 'scroll', 'move') AND topic IN ('Sport', 'Politics', 'Business')
