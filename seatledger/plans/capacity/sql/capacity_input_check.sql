WITH enrolled AS (SELECT * FROM roster WHERE year = '26-27'),
targets AS (
  SELECT *, count(*) OVER (PARTITION BY school, trunc(grade)) AS rows_in_cell
  FROM budget
  WHERE year = '26-27' AND isfinite(grade)
),
rules(rule, checked, violations) AS (
  SELECT 'roster_null_year', count(*), count(*) FILTER (year IS NULL) FROM roster
  UNION ALL
  SELECT 'budget_null_year', count(*), count(*) FILTER (year IS NULL) FROM budget
  UNION ALL
  SELECT 'roster_null_grade', count(*), count(*) FILTER (grade_level IS NULL) FROM enrolled
  UNION ALL
  SELECT 'roster_grade_range', count(*), count(*) FILTER (grade_level NOT BETWEEN -1 AND 12)
  FROM enrolled
  UNION ALL
  SELECT 'roster_unknown_school', count(*),
         count(*) FILTER (NOT EXISTS (SELECT 1 FROM school_dim WHERE school = school_name))
  FROM enrolled
  UNION ALL
  SELECT 'budget_null_seats', count(*), count(*) FILTER (budgeted_enrollment IS NULL) FROM targets
  UNION ALL
  SELECT 'budget_grade_range', count(*),
         count(*) FILTER (grade NOT BETWEEN -1 AND 12 OR grade <> trunc(grade))
  FROM targets
  UNION ALL
  SELECT 'budget_repeated_grade', count(*), count(*) FILTER (rows_in_cell > 1) FROM targets
)
SELECT *, rule IN ('roster_null_grade', 'budget_null_seats') AS fatal
FROM rules
