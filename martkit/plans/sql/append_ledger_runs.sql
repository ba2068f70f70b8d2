-- Ledger lines after appending pairs loaded since 2024-03-01 and rewriting the totals.
WITH np AS (
    SELECT DISTINCT seq, ledger_id, col1, col2 FROM ledger_entries
    WHERE loaded_at >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND col1 IS NOT NULL AND col2 IS NOT NULL
),
t AS (SELECT DISTINCT ledger_id FROM np),
l AS (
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
), pl AS (
    SELECT ledger_id, line_no, kind,
           CASE WHEN kind = 'pair' THEN TRY_CAST(nums[1] AS INTEGER) END AS col1,
           CASE WHEN kind = 'pair' THEN TRY_CAST(nums[2] AS INTEGER) END AS col2,
           CASE WHEN kind = 'trailer' THEN TRY_CAST(trim(line, E' \t\r\n\f') AS BIGINT) END AS trailer
    FROM k
),
kept AS (
    SELECT l.ledger_id, l.line_no, l.line FROM ledger_lines l
    JOIN t ON t.ledger_id = l.ledger_id
    WHERE l.line_no < (SELECT max(line_no) FROM ledger_lines x WHERE x.ledger_id = l.ledger_id)
),
kept_pairs AS (
    SELECT pl.ledger_id, sum(col1 - col2) FILTER (WHERE kind = 'pair') AS tot FROM pl
    JOIN kept ON kept.ledger_id = pl.ledger_id AND kept.line_no = pl.line_no
    GROUP BY pl.ledger_id
),
base AS (
    SELECT t.ledger_id, coalesce(max(kept.line_no), 0) AS b FROM t LEFT JOIN kept ON kept.ledger_id = t.ledger_id
    GROUP BY t.ledger_id
),
app AS (
    SELECT np.ledger_id, base.b + row_number() OVER (PARTITION BY np.ledger_id ORDER BY np.seq) AS line_no,
           np.col1::VARCHAR || ', ' || np.col2::VARCHAR || ' ' AS line
    FROM np JOIN base ON base.ledger_id = np.ledger_id
),
tot AS (
    SELECT base.ledger_id, base.b + (SELECT count(*) FROM np WHERE np.ledger_id = base.ledger_id) + 1 AS line_no,
           ' ' || (coalesce(kp.tot, 0) + (SELECT sum(col1 - col2) FROM np WHERE np.ledger_id = base.ledger_id))::VARCHAR
               AS line
    FROM base LEFT JOIN kept_pairs kp ON kp.ledger_id = base.ledger_id
)
SELECT ledger_id, line_no::BIGINT AS line_no, line FROM kept
UNION ALL SELECT ledger_id, line_no::BIGINT, line FROM app
UNION ALL SELECT ledger_id, line_no::BIGINT, line FROM tot
UNION ALL SELECT ledger_id, line_no, line FROM ledger_lines WHERE ledger_id NOT IN (SELECT ledger_id FROM t)
