SELECT student_id, student_name, school, grade_level AS grade, 'new' AS new_or_returning, program_id
FROM ${read_registrations}
