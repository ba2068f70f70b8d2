-- Position in Russian-collation name order, NULL names last.
SELECT employee_id, full_name,
       row_number() OVER (ORDER BY full_name COLLATE ru NULLS LAST, employee_id)::BIGINT AS position
FROM employees
