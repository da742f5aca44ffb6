WITH exported AS (
  SELECT DISTINCT ON (registration_id) *
  FROM ${split_by_prefix}
  WHERE registration_id IS NOT NULL AND completed_at IS NOT NULL
  ORDER BY application_id
),
compared AS (
  SELECT registration_id, application_id,
         CASE WHEN f.registration_id IS NULL THEN 'missing_in_feed'
              WHEN e.registration_id IS NULL THEN 'missing_in_export'
              ELSE 'differs' END AS problem,
         concat_ws(',',
                   CASE WHEN e.student_id IS DISTINCT FROM f.student_id THEN 'student_id' END,
                   CASE WHEN e.school_name IS DISTINCT FROM f.school_name THEN 'school_name' END,
                   CASE WHEN e.grade IS DISTINCT FROM f.grade THEN 'grade' END,
                   CASE WHEN e.completed_at IS DISTINCT FROM f.completed_at THEN 'completed_at' END)
           AS unequal
  FROM exported e
  FULL JOIN (SELECT DISTINCT * FROM registrations) f USING (registration_id)
)
SELECT registration_id, problem, CASE WHEN problem = 'differs' THEN unequal END AS differing,
       application_id
FROM compared
WHERE problem <> 'differs' OR unequal <> ''
