SELECT year, count(*) AS n,
       sum(CASE WHEN grade IS NULL THEN 0 ELSE budgeted_enrollment END)::BIGINT AS grade_budget
FROM budget
GROUP BY ALL
