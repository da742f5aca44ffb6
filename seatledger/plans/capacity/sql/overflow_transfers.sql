WITH gaps AS (
  SELECT network, grade_level, school_name, student_count - greatest(seats, 0) AS gap
  FROM ${capacity_cells}
),
-- One row per excess student and per open seat, numbered in the order in which they are matched.
units AS (
  SELECT *, row_number() OVER (PARTITION BY network, grade_level, gap > 0
                               ORDER BY abs(gap) DESC, school_name) AS turn
  FROM (SELECT *, unnest(range(abs(gap))) FROM gaps)
)
SELECT s.network, s.grade_level, s.school_name AS from_school, r.school_name AS to_school,
       count(*) AS students
FROM (FROM units WHERE gap > 0) s
LEFT JOIN (FROM units WHERE gap < 0) r USING (network, grade_level, turn)
GROUP BY ALL
