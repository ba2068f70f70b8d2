-- Distinct events per four-hour day part pooled over dates, ranked.
WITH d AS (SELECT DISTINCT event_id, epoch_s FROM web_events),
p AS (
    SELECT (4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - '
               || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR AS day_part,
           count(*)::BIGINT AS events
    FROM d GROUP BY 1
)
SELECT row_number() OVER (ORDER BY events DESC, day_part)::INTEGER AS rank, day_part, events FROM p
