WITH RECURSIVE twins AS MATERIALIZED (
  SELECT unnest([student_a, student_b]) AS one, unnest([student_b, student_a]) AS other
  FROM ${duplicate_applicants}
),
same_child(student_id, alias_id) AS (
  SELECT student_id, student_id FROM wide_export WHERE student_id IS NOT NULL
  UNION
  SELECT student_id, other FROM same_child JOIN twins ON one = alias_id
),
applied AS (
  SELECT *, row_number() OVER (ORDER BY submitted_at NULLS FIRST, application_id) AS recency,
         EXISTS (FROM roster WHERE student_number = student_id) AS rostered
  FROM wide_export
)
SELECT s.student_id, first(alias_id ORDER BY rostered DESC, alias_id) AS master_id,
       count(DISTINCT alias_id) AS ids, count(*) AS applications,
       arg_max(fname, recency) FILTER (trim(fname, ' ') <> '') AS fname,
       arg_max(lname, recency) FILTER (trim(lname, ' ') <> '') AS lname,
       arg_max(birth_date, recency) FILTER (birth_date IS NOT NULL) AS birth_date,
       arg_max(guardian_email, recency) FILTER (trim(guardian_email, ' ') <> '') AS guardian_email,
       arg_max(guardian_phone, recency) FILTER (trim(guardian_phone, ' ') <> '') AS guardian_phone
FROM same_child s JOIN applied a ON a.student_id = alias_id
GROUP BY s.student_id
