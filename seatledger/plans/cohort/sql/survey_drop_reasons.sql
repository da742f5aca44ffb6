WITH assessed AS (
  SELECT program_id,
         (SELECT count(*) FROM roster WHERE student_number = student_id) AS roster_rows,
         student_returning, is_staying, current_grade
  FROM ${read_responses}
),
outcomes AS (
  SELECT *,
         CASE WHEN roster_rows = 0 THEN 'not_rostered'
              WHEN coalesce(student_returning, '') NOT IN ('Yes', 'Maybe') THEN 'not_returning'
              WHEN NOT is_staying THEN 'undecided'
              WHEN current_grade IS NULL THEN 'unknown_grade'
              WHEN current_grade = 12 THEN 'graduating'
              ELSE 'kept' END AS outcome
  FROM assessed
)
SELECT program_id, outcome, count(*) AS responses,
       sum(CASE WHEN outcome = 'kept' THEN roster_rows ELSE 0 END)::BIGINT AS cohort_rows
FROM outcomes
GROUP BY ALL
