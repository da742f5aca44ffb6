WITH sides AS (
  SELECT student_id, student_name, next_school AS school, current_grade + 1 AS grade,
         'returning' AS new_or_returning, next_program_id AS program_id
  FROM ${latest_responses}
  WHERE is_staying AND current_grade < 12 AND student_id IN (SELECT student_number FROM roster)
  UNION ALL
  SELECT student_id, student_name, school, grade_level, 'new', program_id
  FROM ${read_registrations}
  WHERE student_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id
                             ORDER BY completed_at DESC NULLS LAST, registration_id DESC) = 1
)
SELECT *, count(*) OVER (PARTITION BY student_id) = 2 AS in_both
FROM sides
QUALIFY NOT in_both OR new_or_returning = 'returning'
