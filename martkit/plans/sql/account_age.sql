-- Age as days since birth over 365, rounded, on 2024-04-01.
SELECT account_id, user_id, round((DATE '2024-04-01' - birth_date) / 365.0)::INTEGER AS age
FROM accounts
