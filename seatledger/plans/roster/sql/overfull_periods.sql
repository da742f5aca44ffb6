WITH seated AS (
  SELECT coalesce(year, '25-26') AS year, school AS school_name,
         try_cast(trunc(grade) AS BIGINT) AS grade_level,
         greatest(sum(budgeted_enrollment), 0)::BIGINT AS seats
  FROM budget
  WHERE isfinite(grade) AND budgeted_enrollment IS NOT NULL
  GROUP BY ALL
),
days AS (
  SELECT DISTINCT year, school_name, grade_level, seats, unnest([entry_date, exit_date]) AS day
  FROM roster JOIN seated USING (year, school_name, grade_level)
),
counted AS (
  SELECT year, school_name, grade_level, seats, day,
         count(DISTINCT student_number)
           FILTER (entry_date <= day AND (exit_date > day) IS NOT FALSE) AS students
  FROM days JOIN roster USING (year, school_name, grade_level)
  WHERE day IS NOT NULL
  GROUP BY ALL
),
runs AS (
  SELECT *, min(day) FILTER (students <= seats)
              OVER (PARTITION BY year, school_name, grade_level ORDER BY day DESC) AS relieved_on
  FROM counted
)
SELECT year, school_name, grade_level, min(day) AS first_day, relieved_on - 1 AS last_day, seats,
       max(students) AS peak_students, first(day ORDER BY students DESC, day) AS peak_date
FROM runs
WHERE students > seats
GROUP BY ALL
