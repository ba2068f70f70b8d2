-- Employees at the company's highest salary.
SELECT employee_id, full_name FROM employees WHERE salary = (SELECT max(salary) FROM employees)
