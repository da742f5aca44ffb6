SELECT field, label, count(*) AS programs, min(program_id) AS chosen_program_id
FROM school_dim UNPIVOT (label FOR field IN (school, full_name, tab, destination))
GROUP BY ALL
HAVING count(*) > 1
