-- Calendar tenure on 2024-04-01 from the interval age function; days30 counts months as 30 days.
WITH t AS (SELECT employee_id, full_name, age(DATE '2024-04-01', start_date) AS iv FROM employees)
SELECT employee_id, full_name,
       datepart('year', iv)::INTEGER AS years, datepart('month', iv)::INTEGER AS months,
       datepart('day', iv)::INTEGER AS days,
       (360 * datepart('year', iv) + 30 * datepart('month', iv) + datepart('day', iv))::INTEGER AS days30
FROM t
