-- Survivors after deleting departments without a declared headcount, with their staff and grades.
WITH gd AS (SELECT department_id FROM departments WHERE declared_headcount IS NULL),
ge AS (SELECT employee_id FROM employees WHERE department_id IN (SELECT department_id FROM gd))
SELECT 'departments' AS table_name, department_id AS id FROM departments WHERE declared_headcount IS NOT NULL
UNION ALL SELECT 'employees', employee_id FROM employees
    WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM gd)
UNION ALL SELECT 'scores', score_id FROM scores
    WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM ge)
