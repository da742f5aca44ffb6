SELECT program_id, school FROM ${program_totals}
