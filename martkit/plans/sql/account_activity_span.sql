-- Per account and signed-in flag group of its visitor: days to the group's last event, or -1.
WITH g AS (SELECT user_id, signed_in, max(epoch_s) AS m FROM web_events GROUP BY user_id, signed_in)
SELECT a.account_id, g.user_id,
       (CASE WHEN g.signed_in THEN make_timestamp(g.m * 1000000)::DATE - a.created_date ELSE -1 END)::INTEGER
           AS span_days
FROM accounts a LEFT JOIN g ON g.user_id = a.user_id
