SELECT response_id, school_attending, next_program_id AS program_id FROM ${read_responses}
