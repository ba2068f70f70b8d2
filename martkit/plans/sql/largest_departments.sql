-- Departments at the highest declared headcount.
SELECT department_id, name, declared_headcount FROM departments
WHERE declared_headcount = (SELECT max(declared_headcount) FROM departments)
