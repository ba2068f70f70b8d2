-- Employees holding a driving licence.
SELECT employee_id FROM employees WHERE driver_license
