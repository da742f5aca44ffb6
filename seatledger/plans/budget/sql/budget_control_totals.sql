SELECT '26-27' AS year,
       count(*) AS budget_rows,
       coalesce(sum(budgeted_enrollment) FILTER (grade IS NOT NULL), 0)::BIGINT AS grade_seats,
       coalesce(sum(budgeted_enrollment) FILTER (grade IS NULL), 0)::BIGINT AS total_seats
FROM ${extract_budget}
