WITH tabs AS (
  SELECT tab, min(program_id) AS program_id, first(school ORDER BY program_id) AS school
  FROM school_dim GROUP BY ALL
),
chosen AS (
  SELECT tab, file_id, grade, budgeted_enrollment FROM ${parsed_exports}
  WHERE is_extracted
  QUALIFY rank() OVER (PARTITION BY tab ORDER BY exported_at DESC, file_id DESC) = 1
),
delivered AS (
  SELECT tab, count(*) AS exports, first(file_id ORDER BY exported_at DESC, file_id DESC) AS newest
  FROM sheet_files GROUP BY ALL
)
SELECT t.*,
       CASE WHEN newest IS NULL THEN 'missing' WHEN file_id IS NULL THEN 'unusable'
            WHEN file_id <> newest THEN 'stale' ELSE 'ok' END AS status,
       coalesce(exports, 0) AS exports, file_id,
       (SELECT coalesce(sum(budgeted_enrollment), 0)::BIGINT FROM chosen c
        WHERE c.tab = t.tab AND grade IS NOT NULL) AS seats,
       (SELECT count(grade_level) FROM roster
        WHERE year = '27-28' AND school_name = t.school
          AND NOT EXISTS (FROM chosen c WHERE c.tab = t.tab AND grade = grade_level))
         AS uncovered_rows
FROM tabs t
LEFT JOIN delivered USING (tab)
LEFT JOIN (SELECT DISTINCT tab, file_id FROM chosen) USING (tab)
