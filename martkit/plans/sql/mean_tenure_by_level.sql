-- Mean tenure in 30-day-month days per stored level.
WITH t AS (SELECT level, age(DATE '2024-04-01', start_date) AS iv FROM employees)
SELECT level, avg(360 * datepart('year', iv) + 30 * datepart('month', iv) + datepart('day', iv))::DOUBLE
           AS mean_days30
FROM t GROUP BY level
