-- Per department id: how often each grade was given to its staff over four quarters.
SELECT e.department_id,
       CASE WHEN count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'A', false))::INT + (coalesce(s.q2 = 'A', false))::INT + (coalesce(s.q3 = 'A', false))::INT + (coalesce(s.q4 = 'A', false))::INT) END::BIGINT AS grade_a,
       CASE WHEN count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'B', false))::INT + (coalesce(s.q2 = 'B', false))::INT + (coalesce(s.q3 = 'B', false))::INT + (coalesce(s.q4 = 'B', false))::INT) END::BIGINT AS grade_b,
       CASE WHEN count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'C', false))::INT + (coalesce(s.q2 = 'C', false))::INT + (coalesce(s.q3 = 'C', false))::INT + (coalesce(s.q4 = 'C', false))::INT) END::BIGINT AS grade_c,
       CASE WHEN count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'D', false))::INT + (coalesce(s.q2 = 'D', false))::INT + (coalesce(s.q3 = 'D', false))::INT + (coalesce(s.q4 = 'D', false))::INT) END::BIGINT AS grade_d,
       CASE WHEN count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'E', false))::INT + (coalesce(s.q2 = 'E', false))::INT + (coalesce(s.q3 = 'E', false))::INT + (coalesce(s.q4 = 'E', false))::INT) END::BIGINT AS grade_e
FROM employees e LEFT JOIN scores s ON s.employee_id = e.employee_id
GROUP BY e.department_id
