WITH pairs AS (
  SELECT *, count(*) OVER (PARTITION BY year, school_name, student_number) AS teachers
  FROM (SELECT DISTINCT year, school_name, teacher_id, student_number FROM roster)
  WHERE COLUMNS(*) IS NOT NULL
)
SELECT year, school_name, teacher_id,
       count(*) AS students,
       count(*) FILTER (teachers > 1) AS shared_students,
       sum(1 / teachers) AS weighted_students
FROM pairs
GROUP BY ALL
