WITH staged AS (
  SELECT *,
         offered_at IS NOT NULL AND r_registration_id IS NOT NULL AS is_started,
         is_started AND r_completed_at IS NOT NULL AS is_completed,
         (epoch_us(r_completed_at) - epoch_us(offered_at)) / 86400e6 AS waited
  FROM wide_export
)
SELECT program_id, grade_level,
       count(*) AS applications,
       count(DISTINCT student_id) AS applicants,
       count(offered_at) AS offers,
       count(*) FILTER (is_started) AS started,
       count(*) FILTER (is_completed) AS completed,
       completed / nullif(offers, 0) AS offer_yield,
       median(waited) FILTER (is_completed AND waited >= 0) AS median_days
FROM staged
GROUP BY program_id, grade_level
