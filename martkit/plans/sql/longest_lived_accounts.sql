-- Top tenth (half-even) of accounts by days from opening to the owner's last event.
WITH l AS (SELECT user_id, max(epoch_s) AS m FROM web_events GROUP BY user_id),
s AS (
    SELECT a.account_id, (make_timestamp(l.m * 1000000)::DATE - a.created_date)::INTEGER AS days
    FROM accounts a LEFT JOIN l ON l.user_id = a.user_id
),
r AS (SELECT account_id, days, row_number() OVER (ORDER BY days DESC NULLS LAST, account_id) AS rn FROM s)
SELECT account_id, days FROM r
WHERE rn <= (SELECT round_even(count(*)::BIGINT * 0.1, 0) FROM accounts)
