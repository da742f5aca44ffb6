SELECT grade::DOUBLE AS grade, budgeted_enrollment, school, program_id, '26-27' AS year
FROM ${parsed_workbook}
WHERE is_extracted
