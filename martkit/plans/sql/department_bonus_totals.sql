-- Per department id: sums of bonus and of salary plus bonus over employees with both.
WITH b AS (
    SELECT e.*, CASE WHEN s.score_id IS NULL THEN NULL ELSE (1.0 + CASE s.q1 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q2 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q3 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q4 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END)::DECIMAL(4, 1) END AS bonus
    FROM employees e LEFT JOIN scores s ON s.score_id = e.employee_id
),
p AS (
    SELECT *, CASE WHEN bonus > 1.2 THEN 0.2 WHEN bonus > 1.0 THEN 0.1 ELSE 0.0 END AS rate FROM b
)
SELECT department_id,
       sum(CASE WHEN salary IS NOT NULL AND bonus IS NOT NULL THEN salary * bonus END)::DECIMAL(38, 1) AS bonus_total,
       sum(CASE WHEN salary IS NOT NULL AND bonus IS NOT NULL THEN salary + salary * bonus END)::DECIMAL(38, 1)
           AS total_pay
FROM p GROUP BY department_id
