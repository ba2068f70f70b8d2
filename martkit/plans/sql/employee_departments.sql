-- Every employee with their department's name.
SELECT e.employee_id, e.full_name, d.name AS department
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
