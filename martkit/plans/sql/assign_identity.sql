-- Consecutive ids from 1 in loading order (loaded_at, then seq).
WITH e AS (SELECT DISTINCT seq, loaded_at FROM ledger_entries)
SELECT seq, row_number() OVER (ORDER BY loaded_at, seq)::BIGINT AS id FROM e
