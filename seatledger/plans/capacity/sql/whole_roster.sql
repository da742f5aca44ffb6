SELECT student_number, school_name, grade_level, year, teacher_id, entry_date, exit_date, recorded_at
FROM roster
