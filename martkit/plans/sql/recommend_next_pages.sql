-- Per page the five pages most often read next within a session (gap over 300 s ends it).
WITH d AS (SELECT DISTINCT event_id, user_id, epoch_s, page_id FROM web_events),
l AS (SELECT *, lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS p FROM d),
s AS (
    SELECT *, sum(CASE WHEN p IS NULL OR epoch_s - p > 300 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY epoch_s, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM l
),
m AS (
    SELECT page_id, lead(page_id) OVER (PARTITION BY user_id, session_no ORDER BY epoch_s, event_id) AS next_page_id
    FROM s WHERE page_id IS NOT NULL
),
c AS (SELECT page_id, next_page_id, count(*) AS n FROM m WHERE page_id <> next_page_id GROUP BY ALL),
r AS (SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY n DESC, next_page_id)::INT AS rank, next_page_id, n FROM c)
SELECT * FROM r WHERE rank <= 5
