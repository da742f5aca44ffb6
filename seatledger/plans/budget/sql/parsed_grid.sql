-- Every row of the relation `grid`, whose sheets are told apart by `sheet`, as the extraction
-- understands it.
WITH stripped AS (
  SELECT *,
         [regexp_replace(coalesce(cell, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
          FOR cell IN [c0, c1, c2, c3, c4]] AS cells
  FROM grid
),
numbered AS (
  SELECT *,
         [CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND abs(try_cast(cell AS DOUBLE)) < 1e15 THEN try_cast(cell AS DOUBLE) END
          FOR cell IN cells] AS numbers,
         list_contains(cells, 'Grade')
           AND list_bool_or([contains(cell, 'Budgeted Enrollment') FOR cell IN cells]) AS is_header
  FROM stripped
),
graded AS (
  SELECT *,
         min(row_idx) FILTER (is_header) OVER (PARTITION BY sheet) AS header_idx,
         trunc(numbers[2])::BIGINT AS budgeted_enrollment,
         CASE WHEN cells[1] = 'TK' THEN -1
              WHEN cells[1] IN ('K', 'Kinder.', 'Kindergarten') THEN 0
              WHEN regexp_full_match(cells[1], '(1st|2nd|3rd|([4-9]|1[0-2])th) Grade')
                THEN regexp_extract(cells[1], '[0-9]+')::BIGINT
              ELSE trunc(numbers[1])::BIGINT END AS grade
  FROM numbered
)
SELECT g.*, s.program_id, s.school,
       CASE WHEN header_idx IS NULL OR row_idx <= header_idx THEN NULL
            WHEN cells[1] = '' AND cells[2] = '' THEN 'blank'
            WHEN budgeted_enrollment IS NULL THEN 'bad_seats'
            WHEN cells[1] = '' THEN 'total'
            WHEN grade IS NULL THEN 'bad_grade'
            ELSE 'grade' END AS kind,
       coalesce(kind IN ('grade', 'total') AND s.program_id IS NOT NULL, false) AS is_extracted
FROM graded g
LEFT JOIN (SELECT DISTINCT ON (tab) * FROM school_dim ORDER BY program_id) s USING (tab)
