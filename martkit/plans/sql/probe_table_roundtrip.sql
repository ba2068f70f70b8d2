-- A new target table after one append of all accounts.
SELECT count(*)::BIGINT AS row_count, count(*) > 0 AS ready FROM accounts
