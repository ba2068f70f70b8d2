-- Accounts with a name of at most 100 characters and both dates.
SELECT * FROM accounts
WHERE full_name IS NOT NULL AND length(full_name) <= 100 AND birth_date IS NOT NULL AND created_date IS NOT NULL
