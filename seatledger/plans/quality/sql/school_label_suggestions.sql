WITH misspelt AS (
  SELECT school_name, count(*) AS row_count
  FROM registrations ANTI JOIN school_dim ON full_name = school_name
  WHERE school_name IS NOT NULL
  GROUP BY ALL
),
pairs AS (
  SELECT school_name, program_id, full_name,
         lower(trim(school_name, ' ')) AS text_a, lower(trim(full_name, ' ')) AS text_b
  FROM misspelt
  JOIN school_dim ON abs(length(trim(school_name, ' ')) - length(trim(full_name, ' '))) <= 2
),
nearest AS (
  SELECT DISTINCT ON (school_name) school_name, program_id, full_name, distance
  FROM ${edit_distances}
  WHERE distance <= 2
  ORDER BY distance, program_id
)
SELECT * FROM misspelt LEFT JOIN nearest USING (school_name)
