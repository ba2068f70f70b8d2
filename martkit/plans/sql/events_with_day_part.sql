-- Each distinct event with its UTC time and four-hour day part.
SELECT DISTINCT event_id, user_id, epoch_s, action, page_id, topic, signed_in,
       make_timestamp(epoch_s * 1000000) AS event_time,
       (4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - '
           || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR AS day_part
FROM web_events
