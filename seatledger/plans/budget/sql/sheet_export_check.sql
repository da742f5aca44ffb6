SELECT f.file_id, f.tab, f.exported_at,
       CASE WHEN f.tab NOT IN (SELECT tab FROM school_dim) THEN 'unlisted'
            WHEN count(p.row_idx) = 0 THEN 'empty'
            WHEN count(p.header_idx) = 0 THEN 'no_header'
            WHEN NOT bool_or(p.is_extracted) THEN 'no_rows'
            ELSE 'ok' END AS status,
       count(*) FILTER (p.is_extracted) AS budget_rows
FROM sheet_files f
LEFT JOIN ${parsed_exports} p USING (file_id)
GROUP BY f.file_id, f.tab, f.exported_at
