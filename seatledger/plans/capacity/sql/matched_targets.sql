SELECT t.*, c.student_count
FROM ${seat_targets} t
LEFT JOIN ${roster_counts} c
  ON c.school_name IS NOT DISTINCT FROM t.school_name AND c.grade_level = t.grade_level
