WITH enrolled AS (SELECT * FROM roster WHERE student_number IS NOT NULL AND school_name IS NOT NULL),
steps(year, next_year) AS (VALUES ('23-24', '24-25'), ('24-25', '25-26'), ('25-26', '26-27'))
SELECT a.year, a.school_name, a.grade_level,
       count(DISTINCT a.student_number) AS students,
       count(DISTINCT b.student_number) FILTER (b.school_name = a.school_name) AS stayed,
       count(DISTINCT b.student_number) - stayed AS moved,
       students - stayed - moved AS departed,
       stayed / students AS retention
FROM enrolled a
JOIN steps s USING (year)
LEFT JOIN enrolled b ON b.student_number = a.student_number AND b.year = s.next_year
WHERE a.grade_level IS NOT NULL
GROUP BY a.year, a.school_name, a.grade_level
