-- Bonus coefficient from the employee's own score row with the highest score_id; unknown grades add 0.
WITH s AS (
    SELECT * FROM scores
    WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY score_id DESC) = 1
)
SELECT e.employee_id, CASE WHEN s.score_id IS NULL THEN NULL ELSE (1.0 + CASE s.q1 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 0.0 END + CASE s.q2 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 0.0 END + CASE s.q3 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 0.0 END + CASE s.q4 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 0.0 END)::DECIMAL(4, 1) END AS bonus
FROM employees e LEFT JOIN s ON s.employee_id = e.employee_id
