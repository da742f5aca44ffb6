SELECT registration_id, grade, grade_level FROM ${read_registrations}
