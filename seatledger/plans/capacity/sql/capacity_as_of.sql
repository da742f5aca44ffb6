WITH cells AS (
  SELECT school_name, grade_level, sum(budgeted_enrollment)::BIGINT AS seats
  FROM ${seat_targets}
  GROUP BY ALL
), counted AS (
  SELECT c.school_name, c.grade_level, c.seats,
    count(r.year) FILTER (r.recorded_at::DATE <= DATE '2026-08-17') AS student_count,
    count(r.year) FILTER (
      r.recorded_at::DATE > DATE '2026-08-17' AND r.entry_date <= DATE '2026-08-17'
    ) AS missing_rows,
    count(r.year) FILTER (r.recorded_at IS NULL) AS undated_rows
  FROM cells c
  LEFT JOIN ${roster_of_year} r
    ON r.school_name IS NOT DISTINCT FROM c.school_name AND r.grade_level = c.grade_level
  GROUP BY ALL
)
SELECT *, seats - student_count AS seats_remaining,
  student_count < seats AND student_count + missing_rows >= seats AS falsely_open
FROM counted
