-- The corrected visitor mart: one row per account.
WITH d AS (SELECT DISTINCT event_id, user_id, epoch_s, action FROM web_events),
l AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS p FROM d),
g AS (SELECT *, (epoch_s - p)::BIGINT AS gap FROM l),
s AS (
    SELECT *, (p IS NULL OR gap > 300) AS is_start,
           sum(CASE WHEN p IS NULL OR gap > 300 THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY epoch_s, event_id ROWS UNBOUNDED PRECEDING)::BIGINT AS session_no
    FROM g
),
x AS (SELECT user_id, session_no, max(epoch_s) - min(epoch_s) AS len, count(action) AS acts FROM s GROUP BY user_id, session_no),
sess AS (
    SELECT user_id, (sum(len) // count(*))::BIGINT AS mean_session_s, (sum(acts) // count(*))::BIGINT AS mean_actions
    FROM x GROUP BY user_id
),
tc AS (
    SELECT user_id, topic, count(*) AS n FROM (SELECT DISTINCT event_id, user_id, topic FROM web_events)
    WHERE topic IS NOT NULL GROUP BY user_id, topic
),
tm AS (SELECT user_id, topic, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, topic) AS rn FROM tc),
pc AS (
    SELECT user_id, day_part, count(*) AS n FROM (SELECT DISTINCT event_id, user_id, (4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - ' || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR AS day_part FROM web_events)
    GROUP BY user_id, day_part
),
pm AS (SELECT user_id, day_part, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, day_part) AS rn FROM pc),
vis AS (SELECT user_id, count(DISTINCT event_id)::BIGINT AS visits FROM web_events WHERE action = 'visit' GROUP BY user_id),
u AS (SELECT user_id, bool_or(signed_in) AS fl, max(epoch_s) AS m FROM web_events GROUP BY user_id)
SELECT a.user_id,
       (2024 - year(a.birth_date)
        - CASE WHEN month(a.birth_date) > 4 OR (month(a.birth_date) = 4 AND day(a.birth_date) > 1) THEN 1 ELSE 0 END
       )::INTEGER AS age,
       upper(CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END) AS gender,
       tm.topic AS favorite_topic, pm.day_part AS favorite_day_part, a.account_id,
       (CASE WHEN u.fl THEN make_timestamp(u.m * 1000000)::DATE - a.created_date ELSE -1 END)::INTEGER AS span_days,
       vis.visits, sess.mean_session_s, sess.mean_actions
FROM accounts a
LEFT JOIN tm ON tm.user_id = a.user_id AND tm.rn = 1
LEFT JOIN pm ON pm.user_id = a.user_id AND pm.rn = 1
LEFT JOIN vis ON vis.user_id = a.user_id
LEFT JOIN sess ON sess.user_id = a.user_id
LEFT JOIN u ON u.user_id = a.user_id
