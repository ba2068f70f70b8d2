-- Level rank, lead first; other values unranked.
SELECT employee_id, level,
       CASE level WHEN 'lead' THEN 1 WHEN 'senior' THEN 2 WHEN 'middle' THEN 3 WHEN 'jun' THEN 4 END::INTEGER
           AS level_rank
FROM employees
