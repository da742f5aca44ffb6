WITH kept AS (
  SELECT program_id, grade, sum(coalesce(budgeted_enrollment, 0))::BIGINT AS stored_seats
  FROM budget WHERE year = '26-27' GROUP BY ALL
),
sheet AS (
  SELECT program_id, grade, sum(budgeted_enrollment)::BIGINT AS sheet_seats
  FROM ${extract_budget} GROUP BY ALL
)
SELECT coalesce(k.program_id, s.program_id) AS program_id,
       coalesce(k.grade, s.grade) AS grade,
       stored_seats,
       sheet_seats,
       coalesce(sheet_seats, 0) - coalesce(stored_seats, 0) AS difference,
       CASE WHEN stored_seats IS NULL THEN 'added'
            WHEN sheet_seats IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome
FROM kept k
FULL JOIN sheet s
  ON k.program_id IS NOT DISTINCT FROM s.program_id AND k.grade IS NOT DISTINCT FROM s.grade
WHERE stored_seats IS DISTINCT FROM sheet_seats
