-- Headcount per exact level in each known department with staff.
SELECT d.department_id,
       count(*) FILTER (WHERE e.level = 'jun')::BIGINT AS jun,
       count(*) FILTER (WHERE e.level = 'middle')::BIGINT AS middle,
       count(*) FILTER (WHERE e.level = 'senior')::BIGINT AS senior,
       count(*) FILTER (WHERE e.level = 'lead')::BIGINT AS lead
FROM departments d JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id
