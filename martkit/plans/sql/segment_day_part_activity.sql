-- Distinct events per guessed gender and day part.
WITH g AS (SELECT DISTINCT user_id, CASE WHEN full_name IS NULL OR len(string_split(full_name, ' ')) < 3 THEN NULL
            WHEN (suffix(string_split(full_name, ' ')[1], 'ов') OR suffix(string_split(full_name, ' ')[1], 'ев'))
             AND (suffix(string_split(full_name, ' ')[3], 'ич') OR suffix(string_split(full_name, ' ')[3], 'ыч'))
            THEN 'm' ELSE 'w' END AS gender FROM accounts),
d AS (SELECT DISTINCT event_id, user_id, epoch_s FROM web_events)
SELECT g.gender, (4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - ' || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR AS day_part, count(*)::BIGINT AS events
FROM d JOIN g ON g.user_id = d.user_id
WHERE g.gender IS NOT NULL
GROUP BY 1, 2
