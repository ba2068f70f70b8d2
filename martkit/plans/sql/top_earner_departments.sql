-- Company-wide top earners with their department.
SELECT e.employee_id, d.name AS department, e.full_name, e.salary
FROM employees e LEFT JOIN departments d ON d.department_id = e.department_id
WHERE e.salary = (SELECT max(salary) FROM employees)
