SELECT *, current_grade + 1 AS next_grade FROM ${current_grades}
