SELECT school_name, grade_level, percent_of_seats_filled FROM ${capacity_report}
