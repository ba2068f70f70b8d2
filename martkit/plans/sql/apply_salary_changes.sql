-- Employees with salary set from their latest change (ties to the highest change id).
WITH c AS (
    SELECT * FROM (SELECT DISTINCT * FROM salary_changes)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT e.employee_id, e.full_name, e.birth_date, e.start_date, e.post, e.level,
       CASE WHEN c.change_id IS NULL THEN e.salary ELSE c.salary END AS salary,
       e.department_id, e.driver_license
FROM employees e LEFT JOIN c ON c.employee_id = e.employee_id
