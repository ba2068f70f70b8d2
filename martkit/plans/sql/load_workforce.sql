-- One row per broken workforce rule.
SELECT 'departments' AS table_name, department_id AS row_id, 'name:not_null' AS rule FROM departments WHERE name IS NULL
UNION ALL SELECT 'departments', department_id, 'name:too_long' FROM departments WHERE length(name) > 50
UNION ALL SELECT 'departments', department_id, 'manager:too_long' FROM departments WHERE length(manager) > 50
UNION ALL SELECT 'employees', employee_id, 'full_name:not_null' FROM employees WHERE full_name IS NULL
UNION ALL SELECT 'employees', employee_id, 'full_name:too_long' FROM employees WHERE length(full_name) > 50
UNION ALL SELECT 'employees', employee_id, 'post:not_null' FROM employees WHERE post IS NULL
UNION ALL SELECT 'employees', employee_id, 'post:too_long' FROM employees WHERE length(post) > 50
UNION ALL SELECT 'employees', employee_id, 'level:domain' FROM employees
    WHERE level IS NULL OR level NOT IN ('jun', 'middle', 'senior', 'lead')
UNION ALL SELECT 'employees', employee_id, 'department_id:foreign_key' FROM employees
    WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
UNION ALL SELECT 'scores', score_id, 'employee_id:foreign_key' FROM scores
    WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
UNION ALL SELECT 'scores', score_id, 'q1:domain' FROM scores WHERE q1 NOT IN ('A', 'B', 'C', 'D', 'E')
UNION ALL SELECT 'scores', score_id, 'q2:domain' FROM scores WHERE q2 NOT IN ('A', 'B', 'C', 'D', 'E')
UNION ALL SELECT 'scores', score_id, 'q3:domain' FROM scores WHERE q3 NOT IN ('A', 'B', 'C', 'D', 'E')
UNION ALL SELECT 'scores', score_id, 'q4:domain' FROM scores WHERE q4 NOT IN ('A', 'B', 'C', 'D', 'E')
