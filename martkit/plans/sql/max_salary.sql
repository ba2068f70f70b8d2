-- Highest salary.
SELECT max(salary) AS max_salary FROM employees
