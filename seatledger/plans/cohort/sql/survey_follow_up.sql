WITH students AS (
  SELECT student_number, school_name, max(grade_level) AS grade_level
  FROM roster
  WHERE year = '25-26' AND student_number IS NOT NULL AND school_name IS NOT NULL
  GROUP BY ALL
)
SELECT s.*,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN student_returning = 'Maybe' AND NOT is_staying THEN 'undecided'
            WHEN coalesce(student_returning, '') NOT IN ('Yes', 'Maybe', 'No') THEN 'unreadable'
            END AS reason,
       response_id
FROM students s
LEFT JOIN ${latest_responses} ON student_id = student_number
WHERE coalesce(grade_level < 12, true) AND reason IS NOT NULL
