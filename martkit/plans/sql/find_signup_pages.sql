-- Readers of each page before they had an account, and how many of them opened one.
WITH a AS (
    SELECT user_id, min(created_date) AS opened, bool_or(created_date IS NULL) AS undated FROM accounts GROUP BY 1
),
e AS (
    SELECT DISTINCT page_id, e.user_id, a.user_id IS NOT NULL AS has_account
    FROM web_events e LEFT JOIN a USING (user_id)
    WHERE page_id IS NOT NULL
      AND (a.user_id IS NULL OR (NOT undated AND opened >= to_timestamp(epoch_s)::DATE))
)
SELECT page_id, count(*) AS readers, count_if(has_account)::BIGINT AS signups,
       ((20000 * count_if(has_account) + count(*)) // (2 * count(*)) / 100)::DECIMAL(5, 2) AS signup_pct
FROM e GROUP BY 1
