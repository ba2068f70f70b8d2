-- Salary periods: the opening one, then one from every instant with a change.
WITH c AS (
    SELECT employee_id, changed_at, max(change_id) AS change_id, arg_max({'s': salary}, change_id).s AS salary
    FROM salary_changes GROUP BY 1, 2
),
p AS (
    SELECT employee_id, changed_at AS valid_from, salary, change_id FROM c WHERE employee_id IN (SELECT employee_id FROM employees)
    UNION ALL SELECT employee_id, NULL, salary, NULL FROM employees
)
SELECT employee_id, valid_from, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       salary, change_id
FROM p
