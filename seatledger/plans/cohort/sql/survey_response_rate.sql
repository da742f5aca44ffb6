SELECT school_name, grade_level,
       count(DISTINCT student_number) AS students,
       count(DISTINCT student_id) AS responded,
       responded / students AS response_rate
FROM roster
LEFT JOIN intent ON student_id = student_number
WHERE year = '25-26' AND student_number IS NOT NULL
GROUP BY school_name, grade_level
