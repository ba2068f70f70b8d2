-- Employees whose department id names no department.
SELECT * FROM employees e
WHERE department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.department_id = e.department_id)
