-- 'load' for counted ledgers with a non-empty line, else 'reject'.
SELECT r.ledger_id,
       CASE WHEN EXISTS (SELECT 1 FROM ledger_lines l WHERE l.ledger_id = r.ledger_id AND length(l.line) > 0)
            THEN 'load' ELSE 'reject' END AS route
FROM ledger_runs r
