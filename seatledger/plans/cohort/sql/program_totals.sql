SELECT program_id,
       min(school) AS school,
       coalesce(sum(new_count), 0)::BIGINT AS new_count,
       coalesce(sum(returning_count), 0)::BIGINT AS returning_count,
       coalesce(sum(total_enrollment), 0)::BIGINT AS total_enrollment,
       coalesce(sum(budgeted_enrollment), 0)::BIGINT AS budgeted_enrollment
FROM forecast
WHERE program_id IS NOT NULL
GROUP BY program_id
