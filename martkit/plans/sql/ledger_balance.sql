-- Per ledger: sum of col1 minus sum of col2 over distinct entries.
WITH e AS (SELECT DISTINCT seq, ledger_id, col1, col2 FROM ledger_entries)
SELECT ledger_id, (sum(col1) - sum(col2))::BIGINT AS balance FROM e GROUP BY ledger_id
