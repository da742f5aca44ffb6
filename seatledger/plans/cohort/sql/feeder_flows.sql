SELECT program_id AS from_program_id, named_program_id AS to_program_id, count(*) AS students,
       count(*) / sum(count(*)) OVER (PARTITION BY program_id) AS share
FROM ${latest_responses}
WHERE student_returning IN ('Yes', 'Maybe') AND named_program_id <> program_id
GROUP BY program_id, named_program_id
