-- Smallest department name.
SELECT min(name) AS name FROM departments
