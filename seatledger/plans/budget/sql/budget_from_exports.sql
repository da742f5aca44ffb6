SELECT grade::DOUBLE AS grade, budgeted_enrollment, school, program_id, '27-28' AS year
FROM ${parsed_exports}
WHERE is_extracted
QUALIFY rank() OVER (PARTITION BY tab ORDER BY exported_at DESC, file_id DESC) = 1
