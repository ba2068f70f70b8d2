-- The five visitors with most distinct events, ties to the lower user_id.
WITH a AS (
    SELECT user_id, count(DISTINCT event_id)::BIGINT AS events FROM web_events GROUP BY user_id
), r AS (
    SELECT row_number() OVER (ORDER BY events DESC, user_id)::INTEGER AS rank, user_id, events FROM a
)
SELECT rank, user_id, events FROM r WHERE rank <= 5
