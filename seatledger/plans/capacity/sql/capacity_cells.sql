-- One row per school and grade of the report, with the school's network.
SELECT c.*, (SELECT first(network ORDER BY program_id) FROM school_dim
             WHERE school = c.school_name) AS network
FROM (SELECT school_name, grade_level,
             sum(budgeted_enrollment)::BIGINT AS seats,
             min(student_count) AS student_count
      FROM ${capacity_report}
      GROUP BY ALL) c
