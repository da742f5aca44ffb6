SELECT * FROM forecast ORDER BY program_id::VARCHAR NULLS LAST, grade::VARCHAR NULLS LAST
