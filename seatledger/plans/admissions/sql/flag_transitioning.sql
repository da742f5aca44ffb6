SELECT registration_id, student_id, school_code_registering,
       CASE WHEN school_code_registering
                   IN (SELECT school_code FROM school_dim WHERE destination IS NOT NULL)
            THEN 'Yes' ELSE 'No' END AS transitioning
FROM registrations
