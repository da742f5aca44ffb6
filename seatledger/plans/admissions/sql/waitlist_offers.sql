WITH schools AS (
  SELECT program_id, grade_level, sum(budgeted_enrollment) - min(student_count) AS free
  FROM ${capacity_report}
  GROUP BY program_id, grade_level, school_name
),
pools AS (SELECT program_id, grade_level, sum(free)::BIGINT AS free FROM schools GROUP BY ALL)
SELECT application_id, student_id, program_id, grade_level,
       row_number() OVER (PARTITION BY program_id, grade_level
                          ORDER BY lottery_number NULLS LAST, application_id) AS place,
       CASE WHEN free > 0 THEN free ELSE 0 END AS open_seats,
       place <= open_seats AS gets_offer
FROM wide_export
LEFT JOIN pools USING (program_id, grade_level)
WHERE status = 'waitlisted' AND program_id IS NOT NULL AND grade_level IS NOT NULL
