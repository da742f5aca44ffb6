SELECT *
FROM ${read_responses}
WHERE student_id IS NOT NULL
QUALIFY row_number()
          OVER (PARTITION BY student_id ORDER BY submitted_at DESC NULLS LAST, response_id DESC) = 1
