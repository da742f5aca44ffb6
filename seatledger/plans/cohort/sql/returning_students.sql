SELECT student_id, student_name, next_school AS school, current_grade + 1 AS grade,
       'returning' AS new_or_returning, next_program_id AS program_id,
       response_id, submitted_at, remarks
FROM ${read_responses}
JOIN roster ON student_number = student_id
WHERE is_staying AND current_grade < 12
