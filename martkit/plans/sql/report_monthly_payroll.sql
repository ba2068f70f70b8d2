-- Staff and cost of pay per month and department, day by day.
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day),
c AS (
    SELECT employee_id, changed_at::DATE AS day, arg_max({'s': salary}, (changed_at, change_id)).s AS new_salary
    FROM salary_changes GROUP BY 1, 2
),
paid AS (
    SELECT x.department_id, x.day,
           CASE WHEN x.start_date > x.day THEN 0 WHEN c.day IS NULL THEN coalesce(x.salary, 0) ELSE coalesce(c.new_salary, 0) END AS pay
    FROM (SELECT * FROM employees, days) AS x ASOF LEFT JOIN c ON c.employee_id = x.employee_id AND c.day <= x.day
),
cost AS (
    SELECT date_trunc('month', day)::DATE AS month, department_id, sum(pay) AS total, count(DISTINCT day) AS n FROM paid GROUP BY 1, 2
),
staff AS (
    SELECT m.month, department_id, count(*) AS staff
    FROM employees, (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM days) m
    WHERE start_date <= last_day(m.month) GROUP BY 1, 2
)
SELECT s.month, s.department_id, d.name AS department, s.staff,
       ((200 * c.total + c.n) // (2 * c.n) / 100)::DECIMAL(20, 2) AS cost
FROM staff s JOIN cost c ON c.month = s.month AND c.department_id IS NOT DISTINCT FROM s.department_id
LEFT JOIN departments d ON d.department_id = s.department_id
