SELECT school AS school_name, trunc(grade)::BIGINT AS grade_level, budgeted_enrollment, year,
       program_id
FROM budget
WHERE isfinite(grade)
