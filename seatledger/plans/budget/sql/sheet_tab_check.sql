WITH listed AS (SELECT tab, min(program_id) AS program_id FROM school_dim GROUP BY ALL),
found AS (
  SELECT tab, min(header_idx) AS header_idx, count(*) FILTER (is_extracted) AS budget_rows
  FROM ${parsed_workbook}
  GROUP BY ALL
)
SELECT tab,
       CASE WHEN program_id IS NULL THEN 'unlisted'
            WHEN found.tab IS NULL THEN 'missing'
            WHEN found.header_idx IS NULL THEN 'no_header'
            WHEN found.budget_rows = 0 THEN 'no_rows'
            ELSE 'ok' END AS status,
       program_id,
       CASE WHEN status IN ('ok', 'no_rows') THEN found.header_idx END AS header_idx,
       coalesce(found.budget_rows, 0) AS budget_rows
FROM listed FULL JOIN found USING (tab)
