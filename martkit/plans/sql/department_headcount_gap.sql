-- Declared against counted headcount for every department.
SELECT d.department_id, d.name, d.declared_headcount,
       count(e.employee_id)::BIGINT AS staff,
       (count(e.employee_id) - d.declared_headcount)::BIGINT AS gap
FROM departments d LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.name, d.declared_headcount
