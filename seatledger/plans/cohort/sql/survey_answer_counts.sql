SELECT student_returning, count(*) AS row_count, count(DISTINCT student_id) AS students
FROM ${rostered_responses}
WHERE student_returning IS NOT NULL
GROUP BY ALL
