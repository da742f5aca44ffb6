SELECT network,
       row_number() OVER (PARTITION BY network
                          ORDER BY student_count - seats DESC, school_name NULLS LAST, grade_level)
         AS place,
       school_name, grade_level, student_count, seats,
       student_count - seats AS excess
FROM ${capacity_cells}
WHERE student_count > seats
QUALIFY place <= 5
