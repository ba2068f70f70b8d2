-- Each gender's top 5 pages over accounts left-joined to their distinct events.
WITH g AS (SELECT account_id, user_id, CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END AS gender FROM accounts),
d AS (SELECT DISTINCT event_id, user_id, page_id FROM web_events),
j AS (SELECT g.gender, d.page_id FROM g LEFT JOIN d ON d.user_id = g.user_id WHERE g.gender IS NOT NULL),
p AS (SELECT gender, page_id, count(*)::BIGINT AS n FROM j GROUP BY gender, page_id),
r AS (
    SELECT gender, row_number() OVER (PARTITION BY gender ORDER BY n DESC, page_id NULLS LAST)::INTEGER AS rank,
           page_id, n
    FROM p
)
SELECT gender, rank, page_id, n FROM r WHERE rank <= 5
