SELECT school_name, grade_level, count(*) AS students,
       count(p.student_number) AS profiled_students,
       count(*) FILTER (levenshtein(nullif(lower(trim(home_language, ' ')), ''), 'english') > 1)
         AS other_language_students,
       count(*) FILTER (lower(trim(meal_eligibility, ' ')) IN ('f', 'free', 'r', 'reduced'))
         AS subsidised_meal_students,
       count(*) FILTER (special_education) AS special_education_students
FROM (SELECT DISTINCT school_name, grade_level, student_number FROM roster
      WHERE year = '26-27' AND student_number IS NOT NULL AND grade_level IS NOT NULL) s
LEFT JOIN student_profiles p ON p.student_number = s.student_number
GROUP BY ALL
