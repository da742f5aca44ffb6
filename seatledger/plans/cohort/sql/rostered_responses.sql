SELECT i.* FROM intent i JOIN roster ON student_number = student_id
