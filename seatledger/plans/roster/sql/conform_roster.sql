WITH spellings AS (
  SELECT school_name, first(school ORDER BY school <> school_name, program_id) AS school
  FROM (SELECT DISTINCT school_name FROM roster)
  JOIN school_dim
    ON translate(trim(school, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(trim(school_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
  GROUP BY ALL
),
mended AS (
  SELECT *, coalesce(school, school_name) AS new_school,
         CASE WHEN year SIMILAR TO '20[0-9]{2}-20[0-9]{2}' THEN year[3:5] || year[8:9]
              ELSE year END AS new_year
  FROM roster LEFT JOIN spellings USING (school_name)
)
SELECT student_number, new_school AS school_name, grade_level, new_year AS year, teacher_id,
       entry_date, exit_date, recorded_at, count(*) AS copies,
       count(*) FILTER (new_school <> mended.school_name OR new_year <> mended.year) AS repaired,
       CASE WHEN student_number IS NULL THEN 'no_student'
            WHEN school IS NULL THEN 'unknown_school'
            WHEN (new_year SIMILAR TO '[0-9]{2}-[0-9]{2}') IS NOT TRUE THEN 'bad_year'
            WHEN (grade_level BETWEEN -1 AND 12) IS NOT TRUE THEN 'bad_grade'
            WHEN entry_date IS NULL OR exit_date <= entry_date THEN 'bad_dates' END AS problem
FROM mended
GROUP BY ALL
