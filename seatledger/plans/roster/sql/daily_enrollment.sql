WITH enrolled AS (
  SELECT *, unnest(generate_series(DATE '2026-08-17', DATE '2026-12-18', INTERVAL 1 DAY))::DATE
           AS on_date
  FROM roster
  WHERE year = '26-27' AND student_number IS NOT NULL AND school_name IS NOT NULL
    AND entry_date IS NOT NULL
),
days AS (
  SELECT school_name, on_date,
         count(DISTINCT student_number)
           FILTER (entry_date <= on_date AND (exit_date IS NULL OR exit_date > on_date)) AS students
  FROM enrolled
  GROUP BY ALL
),
budgeted AS (
  SELECT school_name, sum(budgeted_enrollment)::BIGINT AS seats FROM ${seat_targets} GROUP BY ALL
)
SELECT *, seats - students AS seats_remaining
FROM days LEFT JOIN budgeted USING (school_name)
