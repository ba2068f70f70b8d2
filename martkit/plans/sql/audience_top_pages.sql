-- Top 10 pages by distinct events of the target audience's visitors.
WITH d AS (SELECT DISTINCT event_id, user_id, epoch_s, action FROM web_events),
l AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS p FROM d),
g AS (SELECT *, coalesce(abs(epoch_s % 3600 - p % 3600), 0)::BIGINT AS gap FROM l),
s AS (
    SELECT *, (gap = 0 OR gap > 300) AS is_start,
           sum(CASE WHEN gap = 0 OR gap > 300 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY epoch_s, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS session_no
    FROM g
),
sess AS (
    SELECT user_id, (sum(gap) // count(*) FILTER (WHERE is_start))::BIGINT AS mean_session_s,
           (count(action) // count(*) FILTER (WHERE is_start))::BIGINT AS mean_actions
    FROM s GROUP BY user_id
),
feat AS (
    SELECT user_id, max(topic) AS favorite_topic, max((4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - ' || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR) AS favorite_day_part
    FROM web_events GROUP BY user_id
),
vis AS (SELECT user_id, count(DISTINCT event_id)::BIGINT AS visits FROM web_events WHERE action = 'visit' GROUP BY user_id),
grp AS (SELECT user_id, signed_in, max(epoch_s) AS m FROM web_events GROUP BY user_id, signed_in),
span AS (
    SELECT a.account_id, grp.user_id,
           (CASE WHEN grp.signed_in THEN make_timestamp(grp.m * 1000000)::DATE - a.created_date ELSE -1 END)::INTEGER
               AS span_days
    FROM accounts a JOIN grp ON grp.user_id = a.user_id
),
mart AS (
    SELECT a.user_id, round((DATE '2024-04-01' - a.birth_date) / 365.0)::INTEGER AS age,
           upper(CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END) AS gender,
           feat.favorite_topic, feat.favorite_day_part, span.account_id, span.span_days,
           vis.visits, sess.mean_session_s, sess.mean_actions
    FROM accounts a
    LEFT JOIN span ON span.user_id = a.user_id
    LEFT JOIN feat ON feat.user_id = a.user_id
    LEFT JOIN vis ON vis.user_id = a.user_id
    LEFT JOIN sess ON sess.user_id = a.user_id
),
act AS (SELECT * FROM mart WHERE span_days > 0),
r AS (
    SELECT *, row_number() OVER (ORDER BY visits DESC NULLS LAST, mean_session_s DESC NULLS LAST,
                                          mean_actions DESC NULLS LAST, user_id, account_id NULLS LAST) AS rn
    FROM act
),
aud AS (SELECT DISTINCT user_id FROM r WHERE rn <= (SELECT count(*) // 2 FROM act)),
p AS (
    SELECT page_id, count(DISTINCT event_id)::BIGINT AS n FROM web_events
    WHERE page_id IS NOT NULL AND user_id IN (SELECT user_id FROM aud)
    GROUP BY page_id
),
k AS (SELECT row_number() OVER (ORDER BY n DESC, page_id)::INTEGER AS rank, page_id, n FROM p)
SELECT rank, page_id, n FROM k WHERE rank <= 10
