WITH RECURSIVE placed AS (
  SELECT student_number, year, {'school_name': school_name, 'grade_level': grade_level} AS cell
  FROM roster
  WHERE student_number IS NOT NULL AND school_name IS NOT NULL AND grade_level IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_number, year
                             ORDER BY entry_date DESC NULLS LAST, school_name, grade_level) = 1
),
earlier AS (
  SELECT *, count(*) OVER (PARTITION BY cell) AS cell_size FROM placed WHERE year = '25-26'
),
moves AS (
  SELECT e.cell AS source, p.cell AS target, count(*) AS students, count(*) / cell_size AS rate
  FROM placed p LEFT JOIN earlier e USING (student_number)
  WHERE p.year = '26-27'
  GROUP BY e.cell, p.cell, cell_size
),
sizes(cell, years_ahead, size) AS (
  SELECT target, 0::BIGINT, sum(students)::DOUBLE FROM moves GROUP BY target
  UNION ALL
  SELECT target, (SELECT min(years_ahead) + 1 FROM sizes),
         sum(CASE WHEN source IS NULL THEN students ELSE rate * coalesce(size, 0) END)
  FROM moves LEFT JOIN sizes ON cell = source
  WHERE (SELECT min(years_ahead) FROM sizes) < 5
  GROUP BY target
)
SELECT cell.school_name, cell.grade_level, years_ahead, size AS projected_students
FROM sizes
WHERE years_ahead > 0
