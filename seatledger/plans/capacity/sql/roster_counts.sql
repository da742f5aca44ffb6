SELECT school_name, grade_level, count(*) AS student_count
FROM ${roster_of_year}
GROUP BY ALL
