SELECT * FROM intent WHERE response_id IN (SELECT response_id FROM ${read_responses} WHERE is_staying)
