SELECT registration_id, student_name FROM ${read_registrations}
