SELECT response_id, program_id, current_school AS school FROM ${read_responses}
