SELECT *, trunc(grade)::BIGINT AS grade_level FROM budget WHERE isfinite(grade)
