-- Greatest day-part label per visitor.
SELECT user_id, max((4 * ((epoch_s // 3600) % 24 // 4))::VARCHAR || ' - ' || (4 * ((epoch_s // 3600) % 24 // 4) + 4)::VARCHAR) AS favorite_day_part FROM web_events GROUP BY user_id
