-- Every response, with everything that the cohort derives from it.
SELECT i.*,
       CASE WHEN i.grade = 'TK' THEN -1
            WHEN i.grade = 'Kindergarten' THEN 0
            WHEN i.grade = 'K' THEN 1
            WHEN regexp_full_match(i.grade, '(1st|2nd|3rd|([4-9]|1[0-2])th) Grade')
              THEN regexp_extract(i.grade, '[0-9]+')::BIGINT END AS current_grade,
       coalesce(student_returning = 'Yes'
                OR (student_returning = 'Maybe' AND school_attending <> 'TBD'), false) AS is_staying,
       own.school AS current_school,
       named.program_id AS named_program_id,
       coalesce(named.program_id, i.program_id) AS next_program_id,
       coalesce(named.school, own.school) AS next_school
FROM intent i
LEFT JOIN school_dim own USING (program_id)
LEFT JOIN (SELECT DISTINCT ON (destination) * FROM school_dim ORDER BY program_id) named
  ON named.destination = i.school_attending
