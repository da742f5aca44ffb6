WITH sums AS (
  SELECT year, program_id,
         coalesce(sum(budgeted_enrollment) FILTER (grade IS NOT NULL), 0)::BIGINT AS grade_seats,
         count(*) FILTER (grade IS NULL) AS total_rows,
         (sum(budgeted_enrollment) FILTER (grade IS NULL))::BIGINT AS total_seats
  FROM budget
  WHERE budgeted_enrollment IS NOT NULL
  GROUP BY ALL
)
SELECT *, total_seats - grade_seats AS difference,
       CASE WHEN total_rows = 0 THEN 'no_total'
            WHEN total_rows > 1 THEN 'several_totals'
            WHEN total_seats <> grade_seats THEN 'mismatch'
            ELSE 'ok' END AS status
FROM sums
