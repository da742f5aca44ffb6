SELECT student_returning, row_count FROM ${survey_answer_counts}
