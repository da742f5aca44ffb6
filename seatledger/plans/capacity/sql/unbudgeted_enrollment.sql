WITH targets AS ${seat_targets}
SELECT c.*,
       CASE WHEN grade_level IS NULL THEN 'null_grade'
            WHEN NOT EXISTS (SELECT 1 FROM targets t
                             WHERE t.school_name IS NOT DISTINCT FROM c.school_name)
              THEN 'school_not_budgeted'
            ELSE 'grade_not_budgeted' END AS reason
FROM ${roster_counts} c
WHERE NOT EXISTS (SELECT 1 FROM targets t
                  WHERE t.school_name IS NOT DISTINCT FROM c.school_name
                    AND t.grade_level = c.grade_level)
