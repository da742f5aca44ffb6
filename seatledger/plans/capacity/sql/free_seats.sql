SELECT school_name, grade_level, seats_remaining FROM ${capacity_report}
