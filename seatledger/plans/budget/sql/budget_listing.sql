SELECT * FROM budget ORDER BY program_id NULLS FIRST, grade NULLS FIRST
