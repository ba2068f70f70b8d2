-- Greatest topic string per visitor.
SELECT user_id, max(topic) AS favorite_topic FROM web_events GROUP BY user_id
