WITH named AS (
  SELECT DISTINCT student_id, birth_date,
         lower(trim(fname, ' ')) || ' ' || lower(trim(lname, ' ')) AS name
  FROM wide_export
  WHERE fname IS NOT NULL AND lname IS NOT NULL
),
pairs AS (
  SELECT a.student_id AS student_a, b.student_id AS student_b, a.name AS text_a, b.name AS text_b
  FROM named a JOIN named b USING (birth_date)
  WHERE a.student_id < b.student_id
)
SELECT student_a, student_b, min(distance) AS distance
FROM ${edit_distances}
WHERE distance <= 2
GROUP BY ALL
