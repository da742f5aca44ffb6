WITH RECURSIVE contacts AS (
  SELECT student_id, 'email' AS kind, nullif(lower(trim(guardian_email, ' ')), '') AS contact
  FROM wide_export
  UNION
  SELECT student_id, 'phone', nullif(regexp_replace(guardian_phone, '[^0-9]', '', 'g'), '')
  FROM wide_export
),
reached(student_id, relative) AS (
  SELECT student_id, student_id FROM wide_export WHERE student_id IS NOT NULL
  UNION
  SELECT r.student_id, b.student_id
  FROM reached r
  JOIN contacts a ON a.student_id = r.relative
  JOIN contacts b USING (kind, contact)
  WHERE b.student_id IS NOT NULL
)
SELECT student_id, min(relative) AS household_id, count(*) AS household_size
FROM reached
GROUP BY ALL
