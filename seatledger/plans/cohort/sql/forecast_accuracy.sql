WITH plans AS (
  SELECT program_id, grade, sum(total_enrollment) AS planned
  FROM forecast
  WHERE grade IS NOT NULL AND total_enrollment IS NOT NULL
    AND program_id IN (SELECT program_id FROM school_dim)
  GROUP BY ALL
),
enrolled AS (
  SELECT program_id, grade_level AS grade, count(DISTINCT student_number) AS actual
  FROM roster JOIN school_dim ON school = school_name
  WHERE year = '26-27' AND grade_level IS NOT NULL AND program_id IN (SELECT program_id FROM plans)
  GROUP BY ALL
),
sums AS (
  SELECT program_id,
         coalesce(sum(planned), 0)::BIGINT AS planned,
         coalesce(sum(actual), 0)::BIGINT AS actual,
         sum(abs(coalesce(planned, 0) - coalesce(actual, 0)))::BIGINT AS absolute_error
  FROM plans FULL JOIN enrolled USING (program_id, grade)
  GROUP BY ALL
)
SELECT *, (planned - actual) / nullif(actual, 0) AS bias,
       absolute_error / nullif(actual, 0) AS error_rate
FROM sums
