-- Words split on single spaces, empty pieces included, with their counts.
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
GROUP BY word
