SELECT response_id, school_attending, next_school AS school FROM ${read_responses}
