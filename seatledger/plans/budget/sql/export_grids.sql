-- The records of each CSV export. A token is one cell and the separator that ends it.
WITH lexed AS (
  SELECT file_id, tab, exported_at,
         regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                            '("([^"]|"")*"|[^,\r\n]*)(,|\r?\n)') AS tokens
  FROM sheet_files
),
tokens AS (
  SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
  FROM lexed
),
lines AS (
  SELECT *,
         regexp_replace(token, '(,|\r?\n)$', '') AS cell,
         count(*) FILTER (ends_with(token, chr(10)))
           OVER (PARTITION BY file_id ORDER BY position
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
  FROM tokens
),
records AS (
  SELECT file_id, tab, exported_at, line,
         list(nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
              ORDER BY position) AS cells
  FROM lines
  GROUP BY ALL
  HAVING count(*) > 1 OR min(cell) <> ''
)
SELECT file_id, tab, exported_at,
       row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS row_idx,
       cells[1] AS c0, cells[2] AS c1, cells[3] AS c2, cells[4] AS c3, cells[5] AS c4
FROM records
