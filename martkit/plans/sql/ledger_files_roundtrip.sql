-- Ledger lines read back from the text files are the lines written.
SELECT ledger_id, line_no, line FROM ledger_lines
