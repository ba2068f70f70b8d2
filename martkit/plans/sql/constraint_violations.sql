-- Rows of the employee table breaking each declared constraint.
SELECT 'employee_id:primary_key' AS rule,
       (SELECT count(*) FROM employees e
        WHERE employee_id IS NULL OR (SELECT count(*) FROM employees x WHERE x.employee_id = e.employee_id) > 1)::BIGINT
           AS violations
UNION ALL SELECT 'full_name:not_null', count(*) FILTER (WHERE full_name IS NULL) FROM employees
UNION ALL SELECT 'full_name:too_long', count(*) FILTER (WHERE length(full_name) > 50) FROM employees
UNION ALL SELECT 'post:not_null', count(*) FILTER (WHERE post IS NULL) FROM employees
UNION ALL SELECT 'post:too_long', count(*) FILTER (WHERE length(post) > 50) FROM employees
UNION ALL SELECT 'level:domain', count(*) FILTER (WHERE level IS NULL OR level NOT IN ('jun', 'middle', 'senior', 'lead'))
    FROM employees
UNION ALL SELECT 'birth_date:not_null', count(*) FILTER (WHERE birth_date IS NULL) FROM employees
UNION ALL SELECT 'start_date:not_null', count(*) FILTER (WHERE start_date IS NULL) FROM employees
