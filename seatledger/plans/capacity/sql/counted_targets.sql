SELECT * REPLACE (coalesce(student_count, 0) AS student_count) FROM ${matched_targets}
