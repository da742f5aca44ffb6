SELECT * FROM ${roster_counts} ORDER BY school_name NULLS LAST, grade_level NULLS LAST
