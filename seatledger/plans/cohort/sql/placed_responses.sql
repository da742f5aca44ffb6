SELECT response_id, student_id, student_name, grade, next_program_id AS program_id, submitted_at,
       remarks, next_school AS school
FROM ${read_responses}
