-- Exact mean salary per stored level, rounded half-up to cents in integer arithmetic.
WITH s AS (SELECT level, sum(salary)::HUGEINT AS t, count(salary)::HUGEINT AS n FROM employees GROUP BY level)
SELECT level,
       CASE WHEN n = 0 THEN NULL
            ELSE ((t * 200 + n) // (2 * n))::DECIMAL(38, 0) / 100 END::DECIMAL(20, 2) AS mean_salary
FROM s
