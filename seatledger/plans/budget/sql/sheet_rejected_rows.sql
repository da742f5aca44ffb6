SELECT tab, row_idx, program_id, c0, c1, kind AS reason
FROM ${parsed_workbook}
WHERE program_id IS NOT NULL AND kind IN ('bad_seats', 'bad_grade')
