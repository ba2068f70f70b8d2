-- Position by tenure in 30-day-month days, longest first.
WITH t AS (
    SELECT employee_id, age(DATE '2024-04-01', start_date) AS iv FROM employees
), d AS (
    SELECT employee_id,
           (360 * datepart('year', iv) + 30 * datepart('month', iv) + datepart('day', iv))::INTEGER AS days30
    FROM t
)
SELECT employee_id, days30, row_number() OVER (ORDER BY days30 DESC NULLS LAST, employee_id)::BIGINT AS position
FROM d
