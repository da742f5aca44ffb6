SELECT program_id,
       CASE WHEN student_returning IN ('Yes', 'Maybe', 'No') THEN student_returning
            ELSE 'Other' END AS answer,
       count(*) AS students,
       count(*) FILTER (student_id IN (SELECT student_number FROM roster WHERE year = '26-27'))
         AS came_back,
       came_back / students AS return_rate
FROM ${latest_responses}
WHERE student_id IN (SELECT student_number FROM roster WHERE year = '25-26')
GROUP BY program_id, answer
