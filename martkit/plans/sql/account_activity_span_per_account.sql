-- One span per account: days to the last event if ever signed in, else -1.
WITH u AS (SELECT user_id, bool_or(signed_in) AS s, max(epoch_s) AS m FROM web_events GROUP BY user_id)
SELECT a.account_id, a.user_id,
       (CASE WHEN u.s THEN make_timestamp(u.m * 1000000)::DATE - a.created_date ELSE -1 END)::INTEGER
           AS span_days
FROM accounts a LEFT JOIN u ON u.user_id = a.user_id
