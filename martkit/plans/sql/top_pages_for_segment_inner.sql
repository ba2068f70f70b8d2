-- Top 5 known pages among men's accounts, counting only their visitors' real events.
WITH g AS (SELECT account_id, user_id, CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END AS gender FROM accounts),
d AS (SELECT DISTINCT event_id, user_id, page_id FROM web_events WHERE page_id IS NOT NULL),
j AS (SELECT d.page_id FROM g JOIN d ON d.user_id = g.user_id WHERE g.gender = 'm'),
p AS (SELECT page_id, count(*)::BIGINT AS n FROM j GROUP BY page_id),
r AS (SELECT row_number() OVER (ORDER BY n DESC, page_id)::INTEGER AS rank, page_id, n FROM p)
SELECT rank, page_id, n FROM r WHERE rank <= 5
