SELECT * FROM ${budget_grade_rows} WHERE year = '26-27' AND budgeted_enrollment IS NOT NULL
