-- Receipt of the visitors erased because an account of theirs belongs to someone under 16.
WITH young AS (
    SELECT DISTINCT user_id FROM accounts
    WHERE 2024 - year(birth_date) - ((month(birth_date), day(birth_date)) > (4, 1))::INT < 16
)
SELECT user_id, (SELECT count(*) FROM accounts a WHERE a.user_id = y.user_id) AS accounts,
       (SELECT count(DISTINCT event_id) FROM web_events e WHERE e.user_id = y.user_id) AS events
FROM young y
