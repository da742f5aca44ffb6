WITH students AS (
  SELECT program_id, grade,
         count(*) FILTER (new_or_returning = 'new') AS new_count,
         count(*) FILTER (new_or_returning = 'returning') AS returning_count
  FROM ${incoming_students_unique}
  WHERE program_id IS NOT NULL AND grade IS NOT NULL
  GROUP BY ALL
),
seats AS (
  SELECT program_id, grade_level AS grade, sum(budgeted_enrollment) AS seats
  FROM ${seat_targets}
  WHERE program_id IS NOT NULL
  GROUP BY ALL
),
details AS (SELECT * FROM students FULL JOIN seats USING (program_id, grade))
SELECT d.program_id,
       min(s.school) AS school,
       coalesce(d.grade::VARCHAR, 'total') AS grade,
       coalesce(sum(d.new_count), 0)::BIGINT AS new_count,
       coalesce(sum(d.returning_count), 0)::BIGINT AS returning_count,
       coalesce(sum(d.new_count + d.returning_count), 0)::BIGINT AS total_enrollment,
       coalesce(sum(seats), CASE WHEN d.grade IS NULL THEN 0 END)::BIGINT AS budgeted_enrollment
FROM details d
LEFT JOIN school_dim s USING (program_id)
GROUP BY d.program_id, ROLLUP (d.grade)
