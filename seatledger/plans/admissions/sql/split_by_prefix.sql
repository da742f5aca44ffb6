SELECT application_id, r_registration_id AS registration_id, r_student_id AS student_id,
       r_school_name AS school_name, r_grade AS grade, r_r_code AS r_code,
       r_completed_at AS completed_at
FROM wide_export
