-- All employee columns plus the original-rule bonus coefficient.
SELECT e.*, CASE WHEN s.score_id IS NULL THEN NULL ELSE (1.0 + CASE s.q1 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q2 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q3 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q4 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END)::DECIMAL(4, 1) END AS bonus
FROM employees e LEFT JOIN scores s ON s.score_id = e.employee_id
