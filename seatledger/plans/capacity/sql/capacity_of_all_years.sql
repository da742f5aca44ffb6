-- Each usable grade-level budget row, with the roster rows of its year, school and grade.
-- An untagged budget row is read as '25-26'; `was_tagged` tells it from the others.
WITH counted AS (
  SELECT b.*,
         (SELECT count(*)
          FROM roster r
          WHERE r.year = coalesce(b.year, '25-26')
            AND r.school_name IS NOT DISTINCT FROM b.school
            AND r.grade_level = trunc(b.grade)) AS student_count
  FROM budget b
  WHERE isfinite(b.grade) AND b.budgeted_enrollment IS NOT NULL
)
SELECT school AS school_name,
       trunc(grade)::BIGINT AS grade_level,
       student_count,
       budgeted_enrollment,
       budgeted_enrollment - student_count AS seats_remaining,
       round_even(student_count / nullif(budgeted_enrollment, 0) * 1000, 0) / 1000
         AS percent_of_seats_filled,
       coalesce(year, '25-26') AS year,
       program_id,
       year IS NOT NULL AS was_tagged
FROM counted
