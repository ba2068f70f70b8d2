-- Age in completed calendar years on 2024-04-01.
SELECT account_id, user_id,
       (2024 - year(birth_date)
        - CASE WHEN month(birth_date) > 4 OR (month(birth_date) = 4 AND day(birth_date) > 1) THEN 1 ELSE 0 END
       )::INTEGER AS age
FROM accounts
