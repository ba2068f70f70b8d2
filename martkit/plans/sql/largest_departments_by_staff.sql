-- Departments with the most counted employees.
WITH c AS (
    SELECT d.department_id, d.name, count(*)::BIGINT AS staff
    FROM departments d JOIN employees e ON e.department_id = d.department_id
    GROUP BY d.department_id, d.name
)
SELECT department_id, name, staff FROM c WHERE staff = (SELECT max(staff) FROM c)
