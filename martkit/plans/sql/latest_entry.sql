-- The entry with the highest seq of each ledger.
SELECT DISTINCT e.ledger_id, e.seq, e.col1, e.col2
FROM ledger_entries e
WHERE e.seq = (SELECT max(seq) FROM ledger_entries x WHERE x.ledger_id = e.ledger_id)
