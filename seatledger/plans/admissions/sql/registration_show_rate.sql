SELECT program_id, school,
       count(DISTINCT student_id) AS registered,
       count(DISTINCT student_number) FILTER (r.school_name = school) AS attended,
       count(DISTINCT student_number) - attended AS elsewhere,
       registered - attended - elsewhere AS no_shows,
       attended / registered AS show_rate
FROM ${read_registrations}
LEFT JOIN ${roster_of_year} r ON student_number = student_id
WHERE student_id IS NOT NULL AND program_id IS NOT NULL
GROUP BY program_id, school
