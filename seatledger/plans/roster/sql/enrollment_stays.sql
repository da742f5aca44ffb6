-- A stay opens on an entry date that no earlier row reaches.
WITH spans AS ${roster_spans},
openings AS (
  SELECT DISTINCT student_number, school_name, year, entry_date
  FROM spans s
  WHERE NOT EXISTS (
    SELECT 1 FROM spans e
    WHERE e.student_number = s.student_number AND e.school_name = s.school_name AND e.year = s.year
      AND e.entry_date < s.entry_date AND e.until >= s.entry_date)
)
SELECT s.student_number, s.school_name, s.year, o.entry_date,
       nullif(max(s.until), DATE 'infinity') AS exit_date,
       count(*) AS roster_rows,
       count(DISTINCT s.teacher_id) AS teachers
FROM spans s
ASOF JOIN openings o
  ON o.student_number = s.student_number AND o.school_name = s.school_name AND o.year = s.year
 AND s.entry_date >= o.entry_date
GROUP BY ALL
