SELECT response_id, student_id, student_name, grade AS grade_label, program_id, submitted_at, remarks
FROM intent
