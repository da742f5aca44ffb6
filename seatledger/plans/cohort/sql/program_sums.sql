SELECT * EXCLUDE (school) FROM ${program_totals}
