WITH students AS (
  SELECT school_name, grade_level,
         count(DISTINCT student_number) FILTER (year = '25-26') AS earlier,
         count(DISTINCT student_number) FILTER (year = '26-27') AS later
  FROM roster
  WHERE year IN ('25-26', '26-27')
    AND student_number IS NOT NULL AND school_name IS NOT NULL AND grade_level IS NOT NULL
  GROUP BY ALL
),
seats AS (
  SELECT school_name, grade_level,
         (sum(budgeted_enrollment) FILTER (year IS NULL OR year = '25-26'))::BIGINT AS seats_before,
         (sum(budgeted_enrollment) FILTER (year = '26-27'))::BIGINT AS seats_now
  FROM ${budget_grade_rows}
  WHERE (year IS NULL OR year IN ('25-26', '26-27'))
    AND school_name IS NOT NULL AND budgeted_enrollment IS NOT NULL
  GROUP BY ALL
)
SELECT school_name, grade_level,
       coalesce(earlier, 0) AS students_before,
       coalesce(later, 0) AS students_now,
       seats_before, seats_now,
       (later - earlier) / nullif(earlier, 0) AS student_growth,
       seats_now - seats_before AS seat_change
FROM students FULL JOIN seats USING (school_name, grade_level)
