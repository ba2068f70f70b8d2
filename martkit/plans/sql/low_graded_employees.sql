-- Score rows with grade D or E in any quarter.
SELECT score_id, employee_id FROM scores
WHERE q1 IN ('D', 'E') OR q2 IN ('D', 'E') OR q3 IN ('D', 'E') OR q4 IN ('D', 'E')
