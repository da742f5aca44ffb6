-- Every registration, with everything that the cohort derives from it.
SELECT r.*, s.program_id, s.school,
       lname || ', ' || fname AS student_name,
       CASE WHEN grade = 'TK' THEN -1
            WHEN grade = 'K' THEN 0
            ELSE try_cast(regexp_extract(grade, '^[\t-\r ]*([+-]?[0-9]+)[\t-\r ]*$', 1) AS BIGINT)
            END AS grade_level
FROM registrations r
LEFT JOIN (SELECT DISTINCT ON (full_name) * FROM school_dim ORDER BY program_id) s
  ON s.full_name = r.school_name
