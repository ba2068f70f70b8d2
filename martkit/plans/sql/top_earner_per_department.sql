-- Each known department's highest-paid employees, ties kept.
WITH m AS (SELECT department_id, max(salary) AS ms FROM employees GROUP BY department_id)
SELECT d.department_id, d.name AS department, e.employee_id, e.full_name, e.salary
FROM departments d
JOIN m ON m.department_id = d.department_id
JOIN employees e ON e.department_id = d.department_id AND e.salary = m.ms
