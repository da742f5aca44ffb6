SELECT response_id, grade, current_grade FROM ${read_responses}
