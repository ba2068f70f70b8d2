-- Per-department report: staff, pay, grades, bonuses and indexation uplift.
WITH b AS (
    SELECT e.*, CASE WHEN s.score_id IS NULL THEN NULL ELSE (1.0 + CASE s.q1 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q2 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q3 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END + CASE s.q4 WHEN 'A' THEN 0.2 WHEN 'B' THEN 0.1 WHEN 'C' THEN 0.0 WHEN 'D' THEN -0.1 WHEN 'E' THEN -0.2 ELSE 1.0 END)::DECIMAL(4, 1) END AS bonus
    FROM employees e LEFT JOIN scores s ON s.score_id = e.employee_id
),
p AS (
    SELECT *, CASE WHEN bonus > 1.2 THEN 0.2 WHEN bonus > 1.0 THEN 0.1 ELSE 0.0 END AS rate FROM b
),
g AS (
    SELECT p.department_id,
    CASE WHEN p.department_id IS NULL OR count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'A', false))::INT + (coalesce(s.q2 = 'A', false))::INT + (coalesce(s.q3 = 'A', false))::INT + (coalesce(s.q4 = 'A', false))::INT) END::BIGINT AS grade_a,
    CASE WHEN p.department_id IS NULL OR count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'B', false))::INT + (coalesce(s.q2 = 'B', false))::INT + (coalesce(s.q3 = 'B', false))::INT + (coalesce(s.q4 = 'B', false))::INT) END::BIGINT AS grade_b,
    CASE WHEN p.department_id IS NULL OR count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'C', false))::INT + (coalesce(s.q2 = 'C', false))::INT + (coalesce(s.q3 = 'C', false))::INT + (coalesce(s.q4 = 'C', false))::INT) END::BIGINT AS grade_c,
    CASE WHEN p.department_id IS NULL OR count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'D', false))::INT + (coalesce(s.q2 = 'D', false))::INT + (coalesce(s.q3 = 'D', false))::INT + (coalesce(s.q4 = 'D', false))::INT) END::BIGINT AS grade_d,
    CASE WHEN p.department_id IS NULL OR count(s.score_id) = 0 THEN NULL ELSE sum((coalesce(s.q1 = 'E', false))::INT + (coalesce(s.q2 = 'E', false))::INT + (coalesce(s.q3 = 'E', false))::INT + (coalesce(s.q4 = 'E', false))::INT) END::BIGINT AS grade_e
    FROM p LEFT JOIN scores s ON s.employee_id = p.employee_id
    GROUP BY p.department_id
),
k AS (SELECT p.department_id, count(*) AS n FROM p JOIN departments d ON d.department_id = p.department_id GROUP BY 1),
a AS (
    SELECT p.department_id,
           avg(360 * datepart('year', age(DATE '2024-04-01', start_date)) + 30 * datepart('month', age(DATE '2024-04-01', start_date))
               + datepart('day', age(DATE '2024-04-01', start_date)))::DOUBLE AS mean_days30,
           sum(salary)::HUGEINT AS sal_sum, count(salary)::HUGEINT AS sal_n,
           sum(bonus * 10)::HUGEINT AS bon_sum10, count(bonus)::HUGEINT AS bon_n,
           count(*) FILTER (WHERE level = 'jun')::BIGINT AS jun,
           count(*) FILTER (WHERE level = 'middle')::BIGINT AS middle,
           count(*) FILTER (WHERE level = 'senior')::BIGINT AS senior,
           count(*) FILTER (WHERE level = 'lead')::BIGINT AS lead,
           sum(salary)::BIGINT AS payroll,
           CASE WHEN p.department_id IS NULL THEN NULL ELSE sum(salary * (1 + rate)) END::DECIMAL(38, 1) AS indexed_payroll,
           CASE WHEN p.department_id IS NULL THEN NULL ELSE
               sum(CASE WHEN salary IS NOT NULL AND bonus IS NOT NULL THEN salary * bonus END) END::DECIMAL(38, 1) AS bonus_total,
           CASE WHEN p.department_id IS NULL THEN NULL ELSE
               sum(CASE WHEN salary IS NOT NULL AND bonus IS NOT NULL THEN salary + salary * bonus END) END::DECIMAL(38, 1) AS total_pay
    FROM p GROUP BY p.department_id
),
r AS (
    SELECT a.*, g.grade_a, g.grade_b, g.grade_c, g.grade_d, g.grade_e,
           (a.indexed_payroll + a.bonus_total)::DECIMAL(38, 1) AS indexed_total_pay,
           k.n AS known_n
    FROM a LEFT JOIN g ON g.department_id IS NOT DISTINCT FROM a.department_id
    LEFT JOIN k ON k.department_id = a.department_id
)
SELECT r.department_id, d.name AS department, d.manager, d.declared_headcount, r.mean_days30,
       CASE WHEN sal_n = 0 THEN NULL ELSE ((sal_sum * 200 + sal_n) // (2 * sal_n))::DECIMAL(38, 0) / 100 END::DECIMAL(20, 2)
           AS mean_salary,
       CASE WHEN known_n IS NULL THEN 0 ELSE jun END AS jun,
       CASE WHEN known_n IS NULL THEN 0 ELSE middle END AS middle,
       CASE WHEN known_n IS NULL THEN 0 ELSE senior END AS senior,
       CASE WHEN known_n IS NULL THEN 0 ELSE lead END AS lead,
       payroll, indexed_payroll, grade_a, grade_b, grade_c, grade_d, grade_e,
       CASE WHEN bon_n = 0 THEN NULL ELSE ((bon_sum10 * 20 + bon_n) // (2 * bon_n))::DECIMAL(38, 0) / 100 END::DECIMAL(10, 2)
           AS mean_bonus_coef,
       bonus_total, total_pay, indexed_total_pay,
       CASE WHEN tb IS NULL OR tb = 0 THEN NULL
            ELSE (sign(ta - tb) * sign(tb) * ((2 * abs(10000 * (ta - tb)) + abs(tb)) // (2 * abs(tb))))::DECIMAL(38, 0) / 100
       END::DECIMAL(10, 2) AS uplift_pct
FROM (SELECT *, (indexed_total_pay * 10)::HUGEINT AS ta, (total_pay * 10)::HUGEINT AS tb FROM r) r
LEFT JOIN departments d ON d.department_id = r.department_id
