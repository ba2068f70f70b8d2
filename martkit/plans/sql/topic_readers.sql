-- Distinct non-NULL account names of visitors with an event on topic 'Sport'.
SELECT DISTINCT full_name
FROM accounts
WHERE full_name IS NOT NULL
  AND user_id IN (SELECT user_id FROM web_events WHERE topic = 'Sport')
