SELECT p.tab, row_idx, program_id, s.school, s.full_name
FROM ${parsed_workbook} p
JOIN school_dim s USING (program_id)
WHERE is_extracted
