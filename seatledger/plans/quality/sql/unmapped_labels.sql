WITH missed(field, label) AS (
  SELECT 'roster.school_name', school_name FROM roster ANTI JOIN school_dim ON school = school_name
  UNION ALL
  SELECT 'registrations.school_name', school_name
  FROM registrations ANTI JOIN school_dim ON full_name = school_name
  UNION ALL
  SELECT 'intent.school_attending', school_attending
  FROM intent ANTI JOIN school_dim ON destination = school_attending
  WHERE school_attending <> 'TBD'
  UNION ALL
  SELECT 'intent.program_id', program_id::VARCHAR FROM intent ANTI JOIN school_dim USING (program_id)
  UNION ALL
  SELECT 'intent.grade', grade FROM ${read_responses} WHERE current_grade IS NULL
)
SELECT field, label, count(*) AS row_count
FROM missed
WHERE label IS NOT NULL
GROUP BY ALL
