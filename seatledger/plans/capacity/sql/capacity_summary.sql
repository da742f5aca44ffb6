SELECT '26-27' AS year,
       count(*) AS grade_rows,
       coalesce(sum(student_count), 0)::BIGINT AS students,
       coalesce(sum(budgeted_enrollment), 0)::BIGINT AS seats
FROM ${capacity_report}
