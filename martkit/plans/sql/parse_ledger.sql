-- Ledger lines classified as pair, blank, trailer or malformed, with their values.
WITH l AS (
    SELECT ledger_id, line_no, line,
           line_no = max(line_no) OVER (PARTITION BY ledger_id) AS is_last,
           list_filter(regexp_extract_all(line, '[\p{L}\p{N}_]+'), lambda x: regexp_full_match(x, '[0-9]+')) AS nums
    FROM ledger_lines
), k AS (
    SELECT *,
           CASE WHEN is_last AND regexp_full_match(line, '\s*[+-]?[0-9]+\s*') THEN 'trailer'
                WHEN is_last THEN 'malformed'
                WHEN regexp_full_match(line, '\s*') THEN 'blank'
                WHEN len(nums) >= 2 THEN 'pair'
                ELSE 'malformed' END AS kind
    FROM l
)
SELECT ledger_id, line_no, kind,
       CASE WHEN kind = 'pair' THEN TRY_CAST(nums[1] AS INTEGER) END AS col1,
       CASE WHEN kind = 'pair' THEN TRY_CAST(nums[2] AS INTEGER) END AS col2,
       CASE WHEN kind = 'trailer' THEN TRY_CAST(trim(line, E' \t\r\n\f') AS BIGINT) END AS trailer
FROM k
