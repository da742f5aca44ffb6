WITH grades AS (
  SELECT student_number, max(grade_level) AS roster_grade
  FROM roster
  WHERE year = '25-26' AND grade_level IS NOT NULL
  GROUP BY ALL
)
SELECT grade AS label, roster_grade, current_grade AS survey_grade,
       count(DISTINCT response_id) AS responses,
       coalesce(current_grade = roster_grade, false) AS agrees
FROM ${read_responses}
JOIN grades ON student_number = student_id
GROUP BY ALL
